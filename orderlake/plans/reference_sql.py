"""Reference SQL for the queries whose result can be stated exactly.

Each constant is standalone DuckDB SQL over the source tables registered as
views under their names (order_records, landing_files, load_log,
rate_quotes, rate_sheet, customer). They are written independently of the
DataFrame code and used to test it. Decimal division in DuckDB goes through
doubles, so dollar conversions use an exact integer form of
round-half-up(amount / rate, 2) for non-negative amounts.
"""

# Typed records of all markets with the first failing checked field.
TYPED_RECORDS = r"""
select r.*,
  try_cast(try_cast(quantity as decimal(38,0)) as bigint) as q_num,
  try_cast(try_cast(price_per_unit as decimal(38,0)) as bigint) as p_num,
  try_cast(try_cast(total_price as decimal(38,0)) as bigint) as t_num,
  try_cast(order_amount as decimal(10,2)) as a_num,
  try_cast(gst as decimal(10,2)) as g_num,
  case when regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( 00:00:00)?')
       then try_cast(substr(order_date, 1, 10) as date) end as d_num
from order_records r
"""

FAILED_RECORDS = f"""
select *,
  case
    when quantity is not null and q_num is null then 'quantity'
    when price_per_unit is not null and p_num is null then 'price_per_unit'
    when total_price is not null and t_num is null then 'total_price'
    when order_amount is not null and a_num is null then 'order_amount'
    when gst is not null and g_num is null then 'gst'
    when order_date is not null and d_num is null then 'order_date'
  end as failed_field
from ({TYPED_RECORDS}) t
"""

BRONZE_ROWS = f"""
select order_id, customer_name, mobile_model as mobile_key, q_num as order_quantity,
  p_num as unit_price, t_num as order_value, promotion_code, a_num as final_order_amount,
  g_num as tax_amount, d_num as order_date, payment_status, shipping_status, payment_method,
  payment_provider, mobile as phone_number, delivery_address as shipping_address,
  file_path as _metadata_file_name, file_row_number as _metadata_row_number,
  file_modified as _metadata_last_modified, source as country
from ({FAILED_RECORDS}) f
where failed_field is null
"""

RATES = r"""
select cast(rate_date as date) as date, cast(usd2usd as integer) as usd2usd,
  cast(usd2eur as decimal(10,4)) as usd2eur, cast(usd2jpy as decimal(10,4)) as usd2jpy
from rate_sheet
"""


def _usd(amount: str, rate: str) -> str:
    return (
        f"cast(((2 * cast({amount} * 100 as bigint) * 10000 + cast({rate} * 10000 as bigint))"
        f" // (2 * cast({rate} * 10000 as bigint))) * 0.01 as decimal(10,2))"
    )


SILVER_ROWS = f"""
with settled as (
  select * from ({BRONZE_ROWS}) b
  where payment_status = 'Paid' and shipping_status = 'Delivered'
), latest as (
  select * from (
    select *, max(_metadata_last_modified) over (partition by country, order_id) as newest from settled
  ) s where _metadata_last_modified = newest
), rated as (
  select l.*, case l.country when 'CHN' then r.usd2jpy when 'FR' then r.usd2eur when 'US' then cast(r.usd2usd as decimal(10,4)) end as rate
  from latest l left join ({RATES}) r on l.order_date = r.date
)
select order_id, order_date, customer_name, phone_number, mobile_key, country,
  case country when 'CHN' then 'East Asia' when 'FR' then 'Western Europe' when 'US' then 'North America' end as region,
  order_quantity,
  case country when 'CHN' then 'YEN' when 'FR' then 'EUR' when 'US' then 'USD' end as local_currency,
  unit_price as local_unit_price, promotion_code,
  final_order_amount as local_total_order_amount, tax_amount as local_tax_amount,
  cast(rate as decimal(15,7)) as exchange_rate,
  {_usd('final_order_amount', 'rate')} as us_total_order_amount,
  {_usd('tax_amount', 'rate')} as us_tax_amount,
  payment_status, shipping_status, payment_method, payment_provider, shipping_address
from rated
"""

REVENUE_BY_COUNTRY_QUARTER = f"""
select country, cast(year(order_date) as integer) as order_year,
  cast(quarter(order_date) as integer) as order_quarter, count(*) as orders,
  cast(sum(us_total_order_amount) as decimal(20,2)) as revenue_usd,
  cast(sum(us_tax_amount) as decimal(20,2)) as tax_usd,
  count(*) filter (where exchange_rate is null) as unrated
from ({SILVER_ROWS}) s
group by all
"""

SILVER_ORDERS = f"select * from ({SILVER_ROWS}) s"

DEDUP_COUNTS = f"""
with settled as (
  select * from ({BRONZE_ROWS}) b where payment_status = 'Paid' and shipping_status = 'Delivered'
), latest as (
  select * from (select *, max(_metadata_last_modified) over (partition by country, order_id) as newest from settled) s
  where _metadata_last_modified = newest
)
select s.country, s.n as settled_rows, coalesce(l.n, 0) as latest_rows, coalesce(l.d, 0) as distinct_orders
from (select country, count(*) n from settled group by 1) s
left join (select country, count(*) n, count(distinct order_id) d from latest group by 1) l using (country)
"""

CAST_WHOLE_NUMBER = f"""
select file_path, file_row_number, q_num as quantity, p_num as price_per_unit, t_num as total_price
from ({TYPED_RECORDS}) t
"""

CAST_DECIMAL = f"select file_path, file_row_number, a_num as order_amount, g_num as gst from ({TYPED_RECORDS}) t"

CAST_DATE = f"select file_path, file_row_number, d_num as order_date from ({TYPED_RECORDS}) t"

LOAD_REJECTS = f"""
select file_path, file_row_number, source, failed_field as field,
  case failed_field when 'quantity' then quantity when 'price_per_unit' then price_per_unit
    when 'total_price' then total_price when 'order_amount' then order_amount when 'gst' then gst
    when 'order_date' then order_date end as raw_value
from ({FAILED_RECORDS}) f where failed_field is not null
"""

LOAD_SKIP_BAD_ROWS = f"""
select file_path, source, count(*) as rows_read,
  count(*) filter (where failed_field is null) as accepted,
  count(*) filter (where failed_field is not null) as rejected
from ({FAILED_RECORDS}) f group by all
"""

FILTER_SETTLED = r"""
select file_path, file_row_number, source, order_id from order_records
where payment_status = 'Paid' and shipping_status = 'Delivered'
"""

LATEST_VERSION = r"""
select file_path, file_row_number, source, order_id, file_modified from (
  select *, max(file_modified) over (partition by source, order_id) as newest from order_records
) r where file_modified = newest
"""

SPLIT_PRODUCT_KEY = r"""
select mobile_model,
  string_split(mobile_model, '/')[1] as brand, string_split(mobile_model, '/')[2] as model,
  string_split(mobile_model, '/')[3] as color, string_split(mobile_model, '/')[4] as memory,
  count(*) as orders
from order_records where mobile_model is not null group by 1
"""

VERSION_CHURN = r"""
select source, cast(versions as integer) as versions, count(*) as orders, sum(records) as records from (
  select source, order_id, count(distinct file_modified) as versions, count(*) as records
  from order_records where order_id is not null group by 1, 2
) o group by 1, 2
"""

DUPLICATE_DELIVERIES = r"""
select source, order_id, payment_status, shipping_status, count(*) as copies,
  count(distinct file_path) as files, min(file_modified) as first_modified, max(file_modified) as last_modified
from order_records
group by source, order_id, customer_name, mobile_model, quantity, price_per_unit, total_price,
  promotion_code, order_amount, gst, order_date, payment_status, shipping_status, payment_method,
  payment_provider, mobile, delivery_address
having count(*) > 1
"""

LATE_ARRIVALS = r"""
select file_path, source, part_date, modified_at, cast(date_diff('day', part_date, cast(modified_at as date)) as integer) as lag_days
from landing_files
where part_date is not null and date_diff('day', part_date, cast(modified_at as date)) >= 2
"""

NEW_FILES = r"""
select file_path, source, format, part_date, file_name, modified_at from landing_files l
where part_date is not null and not starts_with(file_name, '.') and not starts_with(file_name, '_')
  and ((format = 'csv' and (ends_with(file_name, '.csv') or ends_with(file_name, '.csv.gz')))
    or (format = 'json' and ends_with(file_name, '.json'))
    or (format = 'parquet' and ends_with(file_name, '.parquet')))
  and not exists (select 1 from load_log g where g.file_path = l.file_path)
"""

LANDING_INVENTORY = r"""
select case when ends_with(file_name, '.csv.gz') then '.csv.gz' when ends_with(file_name, '.csv') then '.csv'
    when ends_with(file_name, '.json') then '.json' when ends_with(file_name, '.parquet') then '.parquet' end as extension,
  file_path, file_name, regexp_extract(file_path, '^(.*)/[^/]*$', 1) as directory, source, part_date
from landing_files
where ends_with(file_name, '.csv.gz') or ends_with(file_name, '.csv') or ends_with(file_name, '.json') or ends_with(file_name, '.parquet')
"""

PREVIEW_LIMIT = "select * from customer order by c_custkey limit 10"

QUOTES = r"""
select regexp_extract(file_name, 'USD_([A-Z]{3})', 1) as currency,
  strptime(trim(quote_date, '"'), '%m/%d/%Y')::date as quote_date,
  cast(trim(price, '"') as decimal(10,4)) as price
from rate_quotes
"""

SCAN_RATE_QUOTES = QUOTES

ALIGN_RATE_SERIES = f"""
with q as (select distinct * from ({QUOTES}) x)
select quote_date as date,
  max(price) filter (where currency = 'EUR') as usd2eur,
  max(price) filter (where currency = 'JPY') as usd2jpy
from q group by 1
"""

DENSIFY_DATES = f"""
with a as ({ALIGN_RATE_SERIES}),
spine as (select cast(d as date) as date from generate_series((select min(date) from a), (select max(date) from a), interval 1 day) g(d))
select s.date, a.usd2eur, a.usd2jpy, a.date is not null as quoted from spine s left join a using (date)
"""

FORWARD_FILL = f"""
with d as ({DENSIFY_DATES}),
long as (select 'EUR' as currency, date, usd2eur as price from d union all select 'JPY', date, usd2jpy from d),
known as (select currency, date as qd, price from long where price is not null)
select l.currency, l.date, k.price as rate, (l.price is null and k.price is not null) as filled
from long l asof left join known k on l.currency = k.currency and l.date >= k.qd
"""

DAILY_RATES = f"""
with f as ({FORWARD_FILL})
select date, 1 as usd2usd, max(rate) filter (where currency = 'EUR') as usd2eur,
  max(rate) filter (where currency = 'JPY') as usd2jpy
from f group by date
"""

RATE_TABLE_LOAD = RATES

JOIN_RATES_LEFT = f"""
select b._metadata_file_name, b._metadata_row_number, b.order_date, r.usd2usd, r.usd2eur, r.usd2jpy
from ({BRONZE_ROWS}) b left join ({RATES}) r on b.order_date = r.date
"""

ORDER_STATUS_FUNNEL = f"""
with latest as (
  select * from (select *, max(_metadata_last_modified) over (partition by country, order_id) as newest
    from ({BRONZE_ROWS}) b where order_id is not null) s
  where _metadata_last_modified = newest
)
select country, payment_status, shipping_status, count(*) as rows, count(distinct order_id) as orders
from latest group by all
"""

DATA_QUALITY_REPORT = f"""
select source, field, count(*) as records, count(*) filter (where raw is null) as nulls,
  count(*) filter (where raw is not null and not ok) as invalid
from (
  select source, unnest([
    {{'field': 'order_id', 'raw': order_id, 'ok': true}},
    {{'field': 'customer_name', 'raw': customer_name, 'ok': true}},
    {{'field': 'mobile_model', 'raw': mobile_model, 'ok': true}},
    {{'field': 'quantity', 'raw': quantity, 'ok': q_num is not null}},
    {{'field': 'price_per_unit', 'raw': price_per_unit, 'ok': p_num is not null}},
    {{'field': 'total_price', 'raw': total_price, 'ok': t_num is not null}},
    {{'field': 'promotion_code', 'raw': promotion_code, 'ok': true}},
    {{'field': 'order_amount', 'raw': order_amount, 'ok': a_num is not null}},
    {{'field': 'gst', 'raw': gst, 'ok': g_num is not null}},
    {{'field': 'order_date', 'raw': order_date, 'ok': d_num is not null}},
    {{'field': 'payment_status', 'raw': payment_status, 'ok': true}},
    {{'field': 'shipping_status', 'raw': shipping_status, 'ok': true}},
    {{'field': 'payment_method', 'raw': payment_method, 'ok': true}},
    {{'field': 'payment_provider', 'raw': payment_provider, 'ok': true}},
    {{'field': 'mobile', 'raw': mobile, 'ok': true}},
    {{'field': 'delivery_address', 'raw': delivery_address, 'ok': true}}
  ], recursive := true)
  from ({TYPED_RECORDS}) t
) u group by all
"""

ORDERS_WITHOUT_RATE = f"""
select country, order_date, count(*) as orders, cast(sum(local_total_order_amount) as decimal(20,2)) as local_amount
from ({SILVER_ROWS}) s where exchange_rate is null group by all
"""

DATE_BOUNDS = f"""
select min(order_date) as min_date, max(order_date) as max_date,
  cast(date_diff('day', min(order_date), max(order_date)) + 1 as integer) as days
from ({SILVER_ROWS}) s
"""

CUSTOMER_ORDER_HISTORY = f"""
select customer_name, phone_number, shipping_address, country, region, count(*) as orders,
  count(distinct order_id) as distinct_orders, cast(sum(us_total_order_amount) as decimal(20,2)) as revenue_usd,
  min(order_date) as first_order, max(order_date) as last_order
from ({SILVER_ROWS}) s group by all
"""

PAYMENT_MIX = f"""
select *, orders / sum(orders) over (partition by country) as order_share from (
  select country, payment_method, payment_provider, count(*) as orders,
    cast(sum(us_total_order_amount) as decimal(20,2)) as revenue_usd
  from ({SILVER_ROWS}) s group by 1, 2, 3
) g
"""


PROMOTION_PERFORMANCE = f"""
select *, orders / sum(orders) over (partition by country) as share from (
  select country, coalesce(promotion_code, 'NA') as promotion_code, count(*) as orders,
    cast(sum(order_quantity) as bigint) as units,
    cast(sum(local_total_order_amount) as decimal(20,2)) as local_amount,
    cast(sum(us_total_order_amount) as decimal(20,2)) as revenue_usd
  from ({SILVER_ROWS}) s group by 1, 2
) g
"""


MONTHLY_MARKET_SHARE = f"""
select month, country, revenue_usd,
  cast(revenue_usd as double) / sum(cast(revenue_usd as double)) over (partition by month) as share
from (
  select date_trunc('month', order_date)::date as month, country,
    cast(sum(us_total_order_amount) as decimal(20,2)) as revenue_usd
  from ({SILVER_ROWS}) s where order_date is not null and us_total_order_amount is not null group by 1, 2
) g
"""


PRODUCT_REVENUE_RANKING = f"""
select * from (
  select *, cast(rank() over (partition by country order by revenue_usd desc) as integer) as rank from (
    select country, mobile_key, cast(sum(us_total_order_amount) as decimal(20,2)) as revenue_usd,
      cast(sum(order_quantity) as bigint) as units
    from ({SILVER_ROWS}) s where us_total_order_amount is not null group by 1, 2
  ) g
) r where rank <= 10
"""


TOP_CUSTOMERS = f"""
select * from (
  select *, cast(rank() over (partition by country order by revenue_usd desc nulls last) as integer) as rank from (
    select country, customer_name, phone_number, shipping_address, count(*) as orders,
      cast(sum(us_total_order_amount) as decimal(20,2)) as revenue_usd
    from ({SILVER_ROWS}) s group by 1, 2, 3, 4
  ) g
) r where rank <= 10
"""


DAILY_REVENUE_ROLLING = f"""
with s as (select * from ({SILVER_ROWS}) x where order_date is not null),
days as (select cast(d as date) as order_date from generate_series((select min(order_date) from s), (select max(order_date) from s), interval 1 day) g(d)),
grid as (select c.country, d.order_date from (select distinct country from s) c, days d),
daily as (select country, order_date, sum(us_total_order_amount) as rev from s group by all),
full_ as (select g.country, g.order_date, cast(coalesce(d.rev, 0) as decimal(20,2)) as revenue_usd from grid g left join daily d using (country, order_date))
select country, order_date, revenue_usd,
  cast(sum(revenue_usd) over (partition by country order by order_date range between interval 6 day preceding and current row) as decimal(20,2)) as revenue_7d
from full_
"""

STATUS_REGRESSIONS = f"""
with b as (select * from ({BRONZE_ROWS}) x where order_id is not null),
per as (
  select country, order_id,
    max(_metadata_last_modified) filter (where payment_status = 'Paid' and shipping_status = 'Delivered') as settled_at,
    max(_metadata_last_modified) as latest_at
  from b group by 1, 2
)
select p.country, p.order_id, p.settled_at, p.latest_at,
  (select min(payment_status) from b where b.country = p.country and b.order_id = p.order_id and b._metadata_last_modified = p.latest_at) as latest_payment_status
from per p where settled_at < latest_at
"""

RATE_GAPS = f"""
with f as ({FORWARD_FILL}),
t as (select *, rate is not null and not filled as own from f),
isl as (select *, sum(case when own then 1 else 0 end) over (partition by currency order by date rows between unbounded preceding and current row) as island from t),
runs as (select currency, max(n) as longest from (select currency, island, count(*) n from isl where not own group by 1, 2) r group by 1)
select t.currency, cast(count(*) filter (where own) as integer) as quoted_days,
  cast(count(*) filter (where filled) as integer) as filled_days,
  cast(count(*) filter (where rate is null) as integer) as empty_days,
  cast(coalesce(max(runs.longest), 0) as integer) as longest_gap
from t left join runs using (currency) group by t.currency
"""

PRICE_CHECK = f"""
with t as (
  select *, case when regexp_replace(coalesce(promotion_code, ''), '[^0-9]', '', 'g') = '' then 0
    else cast(regexp_replace(promotion_code, '[^0-9]', '', 'g') as integer) end as pct
  from ({TYPED_RECORDS}) x where q_num is not null and p_num is not null
), e as (
  select *, q_num * p_num as total, cast(q_num * p_num as hugeint) * (100 - pct) as x100 from t
)
select file_path, file_row_number, pct as discount_pct, total as expected_total,
  cast(cast(x100 as decimal(38,2)) * 0.01 as decimal(12,2)) as expected_amount,
  cast(cast((2 * x100 * 15 + 100) // 200 as decimal(38,2)) * 0.01 as decimal(12,2)) as expected_tax,
  t_num = total as total_ok,
  a_num = cast(cast(x100 as decimal(38,2)) * 0.01 as decimal(12,2)) as amount_ok,
  g_num = cast(cast((2 * x100 * 15 + 100) // 200 as decimal(38,2)) * 0.01 as decimal(12,2)) as tax_ok
from e
"""

# Settled rows of every version with their rate and dollar amount.
CONVERTED_VERSIONS = f"""
select *, {_usd('final_order_amount', 'rate')} as usd from (
  select b.*, case b.country when 'CHN' then r.usd2jpy when 'FR' then r.usd2eur when 'US' then cast(r.usd2usd as decimal(10,4)) end as rate
  from ({BRONZE_ROWS}) b left join ({RATES}) r on b.order_date = r.date
  where payment_status = 'Paid' and shipping_status = 'Delivered'
) v
"""

REVENUE_RESTATEMENT = f"""
with versions as (
  select * from ({CONVERTED_VERSIONS}) v
), closes as (
  select distinct date_trunc('month', order_date) as month,
    date_trunc('month', order_date) + interval 1 month + interval 1 day as close
  from versions where order_date is not null
  union all select null, timestamp '9999-01-01'
), known as (
  select v.*, c.month as closed, max(_metadata_last_modified) over (partition by country, order_id, c.month) as newest
  from versions v join closes c on v._metadata_last_modified < c.close
), counted as (
  select *, date_trunc('month', order_date) as month from known
  where _metadata_last_modified = newest and order_date is not null
    and (closed is null or closed = date_trunc('month', order_date))
)
select country, cast(month as date) as month,
  cast(coalesce(sum(usd) filter (where closed is not null), 0) as decimal(20,2)) as reported_us_revenue,
  cast(coalesce(sum(usd) filter (where closed is null), 0) as decimal(20,2)) as current_us_revenue,
  cast(coalesce(sum(usd) filter (where closed is null), 0) - coalesce(sum(usd) filter (where closed is not null), 0) as decimal(20,2)) as restated
from counted group by country, month
"""

RATE_QUOTE_GAPS_BY_MARKET = f"""
with latest as (
  select * from (
    select *, max(_metadata_last_modified) over (partition by country, order_id) as newest
    from ({BRONZE_ROWS}) b where payment_status = 'Paid' and shipping_status = 'Delivered'
  ) s where _metadata_last_modified = newest
), rated as (
  select l.*, case l.country when 'CHN' then r.usd2jpy when 'FR' then r.usd2eur when 'US' then cast(r.usd2usd as decimal(10,4)) end as rate,
    l.country <> 'US' and not exists (
      select 1 from ({QUOTES}) q
      where q.quote_date = l.order_date and q.currency = case l.country when 'CHN' then 'JPY' else 'EUR' end
    ) as unquoted
  from latest l left join ({DAILY_RATES}) r on l.order_date = r.date
), priced as (
  select *, {_usd('final_order_amount', 'rate')} as usd, rate is not null and unquoted as filled from rated
)
select country, count(*) as orders, count(*) filter (where filled) as filled_orders,
  count(*) filter (where rate is null) as unrated_orders,
  cast(coalesce(sum(usd), 0) as decimal(20,2)) as us_revenue,
  cast(coalesce(sum(usd) filter (where filled), 0) as decimal(20,2)) as filled_us_revenue
from priced group by country
"""

CUSTOMER_RETENTION = f"""
with dated as (
  select country, to_json([customer_name, phone_number, shipping_address, region]) as customer, date_trunc('month', order_date) as month
  from ({SILVER_ROWS}) s where order_date is not null
), cohorts as (
  select country, customer, min(month) as cohort from dated group by all
), active as (
  select d.country, c.cohort, cast(datediff('month', c.cohort, d.month) as integer) as months_since, count(distinct d.customer) as customers
  from dated d join cohorts c on d.country = c.country and d.customer = c.customer group by all
)
select a.country, cast(a.cohort as date) as cohort_month, a.months_since, a.customers, z.n as cohort_size
from active a join (select country, cohort, count(*) as n from cohorts group by all) z on a.country = z.country and a.cohort = z.cohort
"""
