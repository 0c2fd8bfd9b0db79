"""Reference SQL for the reports, as plain SQL over the landed tables.

Each constant states, in DuckDB's SQL dialect over the landed tables
registered as views under their own names (``purchases``, ``accounts``,
``order_lines``, ``goods``, ``field_contracts``, ``model_steps``), what one
report returns. The tests run both and compare the rows. The statements are
written independently of the Spark code: row-number windows instead of
aggregations, correlated subqueries instead of semi-joins, and so on.
"""

from __future__ import annotations

# A '.' decimal number, as accepted for double fields.
_DECIMAL = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"

_PREPARED_PURCHASES = """
prepared_purchases AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
         order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
         file_modified_at AS tech_update_date,
         TRY_CAST(NULLIF(regexp_extract(order_purchase_timestamp, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'), '') AS DATE)
           AS date_ref
  FROM purchases)"""

_PREPARED_ACCOUNTS = """
prepared_accounts AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
         file_modified_at AS tech_update_date
  FROM accounts)"""

_PREPARED_GOODS = """
prepared_goods AS (
  SELECT product_id, product_category_name, product_name_lenght, product_description_lenght,
         product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
         product_category_name_english, file_modified_at AS tech_update_date
  FROM goods)"""

_CHECKED_ORDER_LINES = f"""
parsed_order_lines AS (
  SELECT *,
    CASE WHEN regexp_full_match(order_item_id, '[+-]?[0-9]+') THEN TRY_CAST(order_item_id AS INTEGER) END AS item_no,
    CASE WHEN regexp_full_match(shipping_limit_date,
                                '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
         THEN TRY_CAST(shipping_limit_date AS TIMESTAMP) END AS shipping_ts,
    CASE WHEN regexp_full_match(price, '{_DECIMAL}') THEN TRY_CAST(price AS DOUBLE) END AS price_value
  FROM order_lines),
checked_order_lines AS (
  SELECT *,
    list_filter([
      CASE WHEN order_item_id IS NOT NULL AND item_no IS NULL THEN 'order_item_id' END,
      CASE WHEN shipping_limit_date IS NOT NULL AND shipping_ts IS NULL THEN 'shipping_limit_date' END,
      CASE WHEN price IS NOT NULL AND price_value IS NULL THEN 'price' END], lambda x: x IS NOT NULL) AS bad_fields
  FROM parsed_order_lines),
prepared_order_lines AS (
  SELECT order_id, item_no AS order_item_id, product_id, seller_id, shipping_ts AS shipping_limit_date,
         price_value AS price, freight_value, file_modified_at AS tech_update_date
  FROM checked_order_lines WHERE len(bad_fields) = 0)"""

_CURRENT = """
current_purchases AS (
  SELECT * FROM prepared_purchases
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY tech_update_date DESC) = 1),
current_accounts AS (
  SELECT * FROM prepared_accounts
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY tech_update_date DESC) = 1),
current_order_lines AS (
  SELECT * FROM prepared_order_lines WHERE order_item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id
    ORDER BY tech_update_date DESC, price DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST,
             shipping_limit_date DESC NULLS LAST, freight_value DESC NULLS LAST) = 1)"""

_FACTS = f"""
line_totals AS (
  SELECT order_id, count(*) AS nb_items, coalesce(sum(price), 0) AS spending,
         sum(coalesce(CASE WHEN regexp_full_match(freight_value, '{_DECIMAL}')
                           THEN TRY_CAST(freight_value AS DOUBLE) END, 0)) AS freight
  FROM current_order_lines GROUP BY order_id),
order_facts AS (
  SELECT o.order_id, o.customer_id, a.customer_unique_id, o.order_status, o.date_ref,
         coalesce(t.nb_items, 0) AS nb_items, coalesce(t.spending, 0.0) AS spending,
         coalesce(t.freight, 0.0) AS freight
  FROM current_purchases o
  JOIN current_accounts a ON a.customer_id = o.customer_id AND a.customer_unique_id IS NOT NULL
  LEFT JOIN line_totals t ON t.order_id = o.order_id)"""

_JOINED = """
orders_with_person AS (
  SELECT a.customer_unique_id, p.*
  FROM prepared_purchases p JOIN prepared_accounts a ON p.customer_id = a.customer_id),
orders_per_person AS (
  SELECT customer_unique_id, count(*) AS nb_orders FROM orders_with_person GROUP BY customer_unique_id),
repeat_persons AS (SELECT customer_unique_id FROM orders_per_person WHERE nb_orders > 1),
repeat_customer_accounts AS (
  SELECT * FROM prepared_accounts a
  WHERE EXISTS (SELECT 1 FROM repeat_persons r WHERE r.customer_unique_id = a.customer_unique_id)),
repeat_customer_profiles AS (
  SELECT DISTINCT customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
  FROM repeat_customer_accounts)"""

_CATEGORIES = """
product_categories AS (
  SELECT DISTINCT product_id,
         coalesce(product_category_name_english, lower(product_category_name), 'unknown') AS category
  FROM prepared_goods),
lines_with_category AS (
  SELECT l.*, coalesce(c.category, 'unknown') AS category
  FROM current_order_lines l LEFT JOIN product_categories c ON c.product_id = l.product_id)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


_BASE = (_PREPARED_PURCHASES, _PREPARED_ACCOUNTS, _CHECKED_ORDER_LINES)
_ALL = (*_BASE, _PREPARED_GOODS, _CURRENT)

ORDERS_WITH_PERSON = _with(*_BASE, _JOINED) + "SELECT * FROM orders_with_person"
ORDERS_PER_PERSON = (
    _with(*_BASE, _JOINED)
    + "SELECT * FROM orders_per_person ORDER BY nb_orders DESC, customer_unique_id ASC NULLS LAST"
)
REPEAT_PERSONS = _with(*_BASE, _JOINED) + "SELECT * FROM repeat_persons"
REPEAT_CUSTOMER_ACCOUNTS = _with(*_BASE, _JOINED) + "SELECT * FROM repeat_customer_accounts"
REPEAT_CUSTOMER_PROFILES = _with(*_BASE, _JOINED) + "SELECT * FROM repeat_customer_profiles"
REPEAT_CUSTOMER_COUNT = _with(*_BASE, _JOINED) + "SELECT count(*) AS nb_repeaters FROM repeat_customer_profiles"
REPEAT_PERSON_COUNT = (
    _with(*_BASE, _JOINED) + "SELECT count(DISTINCT customer_unique_id) AS nb_repeaters FROM repeat_customer_profiles"
)

_DAILY = """
daily AS (
  SELECT customer_unique_id, date_ref, count(*) AS nb_orders, sum(nb_items) AS nb_items,
         sum(spending) AS spending, sum(freight) AS freight, sum(spending) / count(*) AS avg_order_value
  FROM order_facts WHERE date_ref IS NOT NULL GROUP BY customer_unique_id, date_ref)"""

DAILY_CUSTOMER_STATS = (
    _with(*_ALL, _FACTS, _DAILY)
    + "SELECT * FROM daily WHERE date_ref = (SELECT max(date_ref) FROM current_purchases)"
)
DAILY_CUSTOMER_STATS_BACKFILL = (
    _with(*_ALL, _FACTS, _DAILY) + "SELECT * FROM daily WHERE date_ref BETWEEN DATE '2019-01-01' AND DATE '2021-12-31'"
)

_LIFETIME = """
lifetime AS (
  SELECT customer_unique_id, count(*) AS nb_orders, sum(nb_items) AS nb_items, sum(spending) AS spending,
         min(date_ref) AS first_day, max(date_ref) AS last_day, count(DISTINCT date_ref) AS active_days,
         count(DISTINCT customer_id) AS nb_accounts
  FROM order_facts GROUP BY customer_unique_id)"""

CUSTOMER_LIFETIME_STATS = _with(*_ALL, _FACTS, _LIFETIME) + "SELECT * FROM lifetime"

RFM_SCORES = (
    _with(*_ALL, _FACTS, _LIFETIME)
    + """,
measures AS (
  SELECT customer_unique_id,
         CAST((SELECT max(last_day) FROM lifetime) + 1 - last_day AS INTEGER) AS recency_days,
         nb_orders AS frequency, spending AS monetary
  FROM lifetime WHERE last_day IS NOT NULL),
n AS (SELECT count(*) AS n FROM measures),
scored AS (
  SELECT m.*,
    CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_unique_id) - 1) / n.n) AS INTEGER) AS r_score,
    CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency, customer_unique_id) - 1) / n.n) AS INTEGER) AS f_score,
    CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary, customer_unique_id) - 1) / n.n) AS INTEGER) AS m_score
  FROM measures m, n)
SELECT customer_unique_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm
FROM scored"""
)

_COHORTS = """
dated AS (SELECT * FROM order_facts WHERE date_ref IS NOT NULL),
cohorts AS (
  SELECT customer_unique_id, date_trunc('month', min(date_ref))::DATE AS cohort_month, count(*) AS n_orders
  FROM dated GROUP BY customer_unique_id)"""

COHORT_RETENTION = (
    _with(*_ALL, _FACTS, _COHORTS)
    + """,
activity AS (SELECT DISTINCT customer_unique_id, date_trunc('month', date_ref)::DATE AS month FROM dated)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
       (SELECT count(*) FROM cohorts c2 WHERE c2.cohort_month = c.cohort_month) AS cohort_size,
       count(*) AS active,
       count(*) / (SELECT count(*) FROM cohorts c2 WHERE c2.cohort_month = c.cohort_month) AS retention
FROM activity a JOIN cohorts c USING (customer_unique_id)
GROUP BY c.cohort_month, month_offset"""
)

REPEAT_RATE_BY_MONTH = (
    _with(*_ALL, _FACTS, _COHORTS)
    + """
SELECT cohort_month, count(*) AS new_buyers, count(*) FILTER (WHERE n_orders >= 2) AS repeaters,
       count(*) FILTER (WHERE n_orders >= 2) / count(*) AS repeat_rate
FROM cohorts GROUP BY cohort_month"""
)

DAYS_BETWEEN_ORDERS = (
    _with(*_ALL, _FACTS, _COHORTS)
    + """,
sequenced AS (
  SELECT customer_unique_id, order_id, date_ref,
         lag(order_id) OVER w AS previous_order_id, lag(date_ref) OVER w AS previous_day
  FROM dated WINDOW w AS (PARTITION BY customer_unique_id ORDER BY date_ref, order_id))
SELECT customer_unique_id, order_id, previous_order_id, CAST(date_ref - previous_day AS INTEGER) AS gap_days
FROM sequenced WHERE previous_order_id IS NOT NULL"""
)

TOP_CUSTOMERS = (
    _with(*_ALL, _FACTS, _DAILY)
    + """,
totals AS (
  SELECT customer_unique_id, sum(spending) AS spending, sum(nb_orders) AS nb_orders
  FROM daily WHERE date_ref BETWEEN DATE '2019-01-01' AND DATE '2021-12-31' GROUP BY customer_unique_id)
SELECT CAST(row_number() OVER (ORDER BY spending DESC, nb_orders DESC, customer_unique_id) AS INTEGER) AS rank,
       customer_unique_id, spending, nb_orders
FROM totals ORDER BY rank LIMIT 10"""
)

MONTHLY_REVENUE = (
    _with(*_ALL)
    + """,
per_order AS (
  SELECT o.order_id, o.date_ref, (SELECT sum(l.price) FROM current_order_lines l WHERE l.order_id = o.order_id) AS value
  FROM current_purchases o WHERE o.date_ref IS NOT NULL),
months AS (
  SELECT date_trunc('month', date_ref)::DATE AS month, count(*) AS nb_orders, coalesce(sum(value), 0) AS revenue
  FROM per_order GROUP BY 1)
SELECT m.month, m.nb_orders, m.revenue,
       CASE WHEN p.revenue <> 0 THEN m.revenue / p.revenue - 1 END AS revenue_change
FROM months m LEFT JOIN months p ON p.month = m.month - INTERVAL 1 MONTH"""
)

ORDER_STATUS_FUNNEL = (
    _with(*_ALL)
    + """,
statuses AS (
  SELECT date_trunc('month', date_ref)::DATE AS month,
         lower(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g')) AS status
  FROM current_purchases)
SELECT month, status, count(*) AS nb_orders,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM statuses GROUP BY month, status"""
)

_DELIVERED = """
delivered AS (
  SELECT o.*, upper(regexp_replace(a.customer_state, '^\\s+|\\s+$', '', 'g')) AS state,
         (epoch(CAST(order_delivered_customer_date AS TIMESTAMP)) - epoch(CAST(order_purchase_timestamp AS TIMESTAMP)))
           / 86400.0 AS delivery_days,
         CAST(left(order_delivered_customer_date, 10) AS DATE) > CAST(left(order_estimated_delivery_date, 10) AS DATE)
           AS is_late
  FROM current_purchases o LEFT JOIN current_accounts a ON a.customer_id = o.customer_id
  WHERE lower(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g')) = 'delivered'
    AND regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND TRY_CAST(order_purchase_timestamp AS TIMESTAMP) IS NOT NULL
    AND TRY_CAST(order_delivered_customer_date AS TIMESTAMP) IS NOT NULL
    AND TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) IS NOT NULL)"""

DELIVERY_PERFORMANCE_BY_STATE = (
    _with(*_ALL, _DELIVERED)
    + """
SELECT state AS customer_state, count(*) AS nb_orders, avg(delivery_days) AS avg_delivery_days,
       avg(CASE WHEN is_late THEN 1.0 ELSE 0.0 END) AS late_share
FROM delivered GROUP BY state"""
)

FREIGHT_SHARE_BY_STATE = (
    _with(*_ALL)
    + f""",
lines AS (
  SELECT upper(regexp_replace(a.customer_state, '^\\s+|\\s+$', '', 'g')) AS customer_state,
         coalesce(l.price, 0) AS price,
         coalesce(CASE WHEN regexp_full_match(l.freight_value, '{_DECIMAL}')
                       THEN TRY_CAST(l.freight_value AS DOUBLE) END, 0) AS freight
  FROM current_order_lines l
  JOIN current_purchases o ON o.order_id = l.order_id
  LEFT JOIN current_accounts a ON a.customer_id = o.customer_id)
SELECT customer_state, count(*) AS nb_lines, sum(price) AS price_total, sum(freight) AS freight_total,
       CASE WHEN sum(price) + sum(freight) <> 0 THEN sum(freight) / (sum(price) + sum(freight)) END AS freight_share
FROM lines GROUP BY customer_state"""
)

HOURLY_PURCHASE_PROFILE = (
    _with(*_ALL)
    + """,
hours AS (
  SELECT isodow(date_ref) AS weekday,
         CAST(regexp_extract(order_purchase_timestamp, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T]([0-9]{1,2})([^0-9]|$)', 1)
              AS INTEGER) AS hour
  FROM current_purchases
  WHERE date_ref IS NOT NULL
    AND regexp_matches(order_purchase_timestamp, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T]([0-9]{1,2})([^0-9]|$)'))
SELECT CAST(weekday AS INTEGER) AS weekday, hour, count(*) AS nb_orders
FROM hours WHERE hour BETWEEN 0 AND 23 GROUP BY weekday, hour"""
)

BASKET_SIZE_DISTRIBUTION = (
    _with(*_ALL)
    + """,
sizes AS (
  SELECT CAST((SELECT count(*) FROM current_order_lines l WHERE l.order_id = o.order_id) AS INTEGER) AS basket_size
  FROM current_purchases o)
SELECT basket_size, count(*) AS nb_orders, count(*) / (SELECT count(*) FROM current_purchases) AS share
FROM sizes GROUP BY basket_size"""
)

CATEGORY_REVENUE = (
    _with(*_ALL, _CATEGORIES)
    + """
SELECT category, count(*) AS nb_lines, coalesce(sum(price), 0) AS revenue,
       CASE WHEN (SELECT sum(price) FROM current_order_lines) <> 0
            THEN coalesce(sum(price), 0) / (SELECT sum(price) FROM current_order_lines) END AS share
FROM lines_with_category GROUP BY category"""
)

PRODUCT_RANK_IN_CATEGORY = (
    _with(*_ALL, _CATEGORIES)
    + """,
per_product AS (
  SELECT category, product_id, count(*) AS nb_lines, coalesce(sum(price), 0) AS revenue
  FROM lines_with_category GROUP BY category, product_id),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY nb_lines DESC, revenue DESC, product_id) AS INTEGER)
    AS rank
  FROM per_product)
SELECT category, product_id, nb_lines, revenue, rank FROM ranked WHERE rank <= 5"""
)

GOODS_MISSING_DETAILS = (
    _with(_PREPARED_GOODS)
    + """,
products AS (SELECT DISTINCT * EXCLUDE (tech_update_date) FROM prepared_goods),
problems AS (
  SELECT product_id, list_filter([
    CASE WHEN product_category_name IS NULL THEN 'category' END,
    CASE WHEN product_weight_g IS NULL OR NOT regexp_full_match(product_weight_g, '[0-9]+') OR product_weight_g = '0'
         THEN 'weight' END,
    CASE WHEN product_length_cm IS NULL OR NOT regexp_full_match(product_length_cm, '[0-9]+') OR product_length_cm = '0'
         THEN 'length' END,
    CASE WHEN product_height_cm IS NULL OR NOT regexp_full_match(product_height_cm, '[0-9]+') OR product_height_cm = '0'
         THEN 'height' END,
    CASE WHEN product_width_cm IS NULL OR NOT regexp_full_match(product_width_cm, '[0-9]+') OR product_width_cm = '0'
         THEN 'width' END], lambda x: x IS NOT NULL) AS missing
  FROM products)
SELECT product_id, missing FROM problems WHERE len(missing) > 0"""
)

PRICE_OUTLIERS = (
    _with(*_ALL)
    + """,
priced AS (SELECT * FROM current_order_lines WHERE price IS NOT NULL),
medians AS (
  SELECT product_id, median(price) AS median_price FROM priced GROUP BY product_id HAVING count(*) >= 5)
SELECT p.order_id, p.order_item_id, p.product_id, p.price, m.median_price
FROM priced p JOIN medians m USING (product_id)
WHERE abs(p.price - m.median_price) > 0.5 * m.median_price"""
)

CO_PURCHASED_PRODUCTS = (
    _with(*_ALL)
    + """,
baskets AS (SELECT DISTINCT order_id, product_id FROM current_order_lines WHERE product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS nb_orders
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 2"""
)

SELLER_REVENUE_RANKING = (
    _with(*_ALL)
    + """,
per_seller AS (
  SELECT seller_id, count(*) AS nb_lines, count(DISTINCT order_id) AS nb_orders, coalesce(sum(price), 0) AS revenue
  FROM current_order_lines GROUP BY seller_id)
SELECT seller_id, nb_lines, nb_orders, revenue,
       CASE WHEN sum(revenue) OVER () <> 0 THEN revenue / sum(revenue) OVER () END AS share,
       CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank
FROM per_seller"""
)

SELLER_CUSTOMER_REACH = (
    _with(*_ALL)
    + """
SELECT l.seller_id, count(DISTINCT a.customer_unique_id) AS nb_persons,
       count(DISTINCT upper(regexp_replace(a.customer_state, '^\\s+|\\s+$', '', 'g'))) AS nb_states,
       count(DISTINCT l.order_id) AS nb_orders
FROM current_order_lines l
JOIN current_purchases o ON o.order_id = l.order_id
JOIN current_accounts a ON a.customer_id = o.customer_id
GROUP BY l.seller_id"""
)

SELLER_DELIVERY_PERFORMANCE = (
    _with(*_ALL, _DELIVERED)
    + """,
sold AS (SELECT DISTINCT seller_id, order_id FROM current_order_lines)
SELECT s.seller_id, count(*) AS nb_orders, avg(d.delivery_days) AS avg_delivery_days,
       avg(CASE WHEN d.is_late THEN 1.0 ELSE 0.0 END) AS late_share
FROM sold s JOIN delivered d ON d.order_id = s.order_id
GROUP BY s.seller_id"""
)

HEAVY_HITTER_SELLERS = (
    _with(*_BASE)
    + """
SELECT seller_id, count(*) / (SELECT count(*) FROM prepared_order_lines) AS est_share
FROM prepared_order_lines WHERE seller_id IS NOT NULL GROUP BY seller_id
HAVING count(*) / (SELECT count(*) FROM prepared_order_lines) >= 0.01"""
)

_LANDED = """
landed AS (
  SELECT 'accounts' AS table_name, source_file, file_modified_at FROM accounts
  UNION ALL SELECT 'purchases', source_file, file_modified_at FROM purchases
  UNION ALL SELECT 'order_lines', source_file, file_modified_at FROM order_lines
  UNION ALL SELECT 'goods', source_file, file_modified_at FROM goods)"""

FILE_INVENTORY = (
    _with(_LANDED)
    + """
SELECT table_name, source_file AS file_name, epoch_ms(max(file_modified_at)) AS update_time_ms, count(*) AS nb_rows
FROM landed GROUP BY table_name, source_file"""
)

DATA_FRESHNESS = (
    _with(_PREPARED_PURCHASES, _LANDED)
    + """
SELECT table_name, count(DISTINCT source_file) AS nb_files, min(file_modified_at) AS first_landed_at,
       max(file_modified_at) AS last_landed_at,
       CASE WHEN table_name = 'purchases' THEN (SELECT max(date_ref) FROM prepared_purchases) END AS max_date_ref
FROM landed GROUP BY table_name"""
)

EXACT_REPEAT_REPORT = """
SELECT 'accounts' AS table_name, (SELECT count(*) FROM accounts) AS nb_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)) AS nb_distinct_rows,
       (SELECT count(*) FROM accounts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)) AS repeated_rows
UNION ALL
SELECT 'purchases', (SELECT count(*) FROM purchases), (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)),
       (SELECT count(*) FROM purchases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases))
UNION ALL
SELECT 'order_lines', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)),
       (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines))
UNION ALL
SELECT 'goods', (SELECT count(*) FROM goods), (SELECT count(*) FROM (SELECT DISTINCT * FROM goods)),
       (SELECT count(*) FROM goods) - (SELECT count(*) FROM (SELECT DISTINCT * FROM goods))"""

VALIDATE_CONTRACTS = """
WITH checks AS (
  SELECT contract_name,
         bool_or(field_name IS NULL OR field_type IS NULL) AS unparsed,
         arg_min(field_type, position) FILTER (
           WHERE field_type IS NOT NULL
             AND field_type NOT IN ('string', 'int', 'bigint', 'long', 'double', 'float', 'timestamp')) AS bad_type,
         count(*) FILTER (WHERE coalesce(is_primary_key, false)) AS nb_keys,
         count(*) FILTER (WHERE coalesce(is_date_ref, false)) AS nb_dates
  FROM field_contracts GROUP BY contract_name)
SELECT contract_name,
       CASE WHEN unparsed THEN 'parse' WHEN bad_type IS NOT NULL THEN 'type' WHEN nb_keys = 0 THEN 'key'
            WHEN nb_dates > 1 THEN 'date_ref' ELSE 'valid' END AS status,
       CASE WHEN NOT unparsed THEN bad_type END AS detail
FROM checks"""

CONTRACT_AUDIT = (
    _with(*_BASE, _PREPARED_GOODS)
    + """
SELECT 'accounts' AS table_name, count(*) AS nb_rows,
       count(*) FILTER (WHERE customer_unique_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT customer_unique_id FROM prepared_accounts WHERE customer_unique_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS duplicated_keys,
       0 AS bad_dates
FROM prepared_accounts
UNION ALL
SELECT 'purchases', count(*), count(*) FILTER (WHERE order_id IS NULL),
       (SELECT count(*) FROM (SELECT order_id FROM prepared_purchases WHERE order_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)),
       count(*) FILTER (WHERE order_purchase_timestamp IS NOT NULL AND order_purchase_timestamp <> ''
                        AND date_ref IS NULL)
FROM prepared_purchases
UNION ALL
SELECT 'order_lines', count(*), count(*) FILTER (WHERE order_id IS NULL),
       (SELECT count(*) FROM (SELECT order_id FROM prepared_order_lines WHERE order_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)), 0
FROM prepared_order_lines
UNION ALL
SELECT 'goods', count(*), count(*) FILTER (WHERE product_id IS NULL),
       (SELECT count(*) FROM (SELECT product_id FROM prepared_goods WHERE product_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)), 0
FROM prepared_goods"""
)

QUARANTINE_ORDER_LINES = (
    _with(_CHECKED_ORDER_LINES)
    + """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, source_file,
       bad_fields
FROM checked_order_lines WHERE len(bad_fields) > 0"""
)

QUARANTINE_SUMMARY = (
    _with(_CHECKED_ORDER_LINES)
    + """,
failures AS (SELECT source_file, unnest(bad_fields) AS field FROM checked_order_lines WHERE len(bad_fields) > 0),
file_rows AS (SELECT source_file, count(*) AS file_rows FROM order_lines GROUP BY source_file)
SELECT f.source_file, f.field, count(*) AS nb_rows, any_value(r.file_rows) AS file_rows,
       count(*) / any_value(r.file_rows) AS share
FROM failures f JOIN file_rows r USING (source_file) GROUP BY f.source_file, f.field"""
)

ORPHAN_ORDER_LINES = (
    _with(*_ALL)
    + """
SELECT order_id, order_item_id, seller_id, price FROM current_order_lines l
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.order_id = l.order_id)"""
)

ORDERS_WITHOUT_LINES = (
    _with(*_ALL)
    + """
SELECT order_id, order_status, date_ref FROM current_purchases o
WHERE NOT EXISTS (SELECT 1 FROM current_order_lines l WHERE l.order_id = o.order_id)"""
)

UNMATCHED_PURCHASE_ACCOUNTS = (
    _with(*_ALL)
    + """
SELECT order_id, customer_id,
       CASE WHEN customer_id IS NULL THEN 'no_account_id' ELSE 'unknown_account' END AS reason
FROM current_purchases o
WHERE customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.customer_id = o.customer_id)"""
)

LATE_ARRIVALS = (
    _with(_PREPARED_PURCHASES)
    + """,
first_rows AS (
  SELECT order_id, date_ref, tech_update_date AS first_seen FROM prepared_purchases
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY tech_update_date) = 1)
SELECT order_id, date_ref, first_seen,
       CAST(CAST(timezone('UTC', first_seen) AS DATE) - date_ref AS INTEGER) AS lag_days
FROM first_rows
WHERE date_ref IS NOT NULL AND CAST(timezone('UTC', first_seen) AS DATE) - date_ref > 2"""
)

ORDER_STATUS_HISTORY = (
    _with(_PREPARED_PURCHASES)
    + """,
versions AS (
  SELECT DISTINCT order_id, tech_update_date,
         lower(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g')) AS order_status
  FROM prepared_purchases)
SELECT order_id, tech_update_date AS changed_at,
       CAST(row_number() OVER (PARTITION BY order_id ORDER BY tech_update_date) AS INTEGER) AS seq, order_status
FROM versions"""
)

ACCOUNTS_ADDRESS_HISTORY = (
    _with(_PREPARED_ACCOUNTS)
    + """,
landings AS (SELECT DISTINCT * FROM prepared_accounts),
marked AS (
  SELECT *, lag(tech_update_date) OVER w IS NULL
            OR (customer_unique_id, customer_zip_code_prefix, customer_city, customer_state)
               IS DISTINCT FROM (lag(customer_unique_id) OVER w, lag(customer_zip_code_prefix) OVER w,
                                 lag(customer_city) OVER w, lag(customer_state) OVER w) AS starts
  FROM landings WINDOW w AS (PARTITION BY customer_id ORDER BY tech_update_date)),
versions AS (SELECT * FROM marked WHERE starts)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       tech_update_date AS valid_from,
       lead(tech_update_date) OVER (PARTITION BY customer_id ORDER BY tech_update_date) AS valid_to,
       lead(tech_update_date) OVER (PARTITION BY customer_id ORDER BY tech_update_date) IS NULL AS is_current
FROM versions"""
)

# Every version is tried for every order of its account: the latest one known by the day first, then the earliest.
ORDERS_WITH_ADDRESS_AT_PURCHASE = (
    _with(*_ALL)
    + f"""
, history AS ({ACCOUNTS_ADDRESS_HISTORY})
SELECT o.order_id, o.customer_id, o.date_ref, h.customer_unique_id, h.customer_zip_code_prefix, h.customer_city,
       h.customer_state, h.valid_from
FROM current_purchases o LEFT JOIN history h ON h.customer_id = o.customer_id AND o.date_ref IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY o.order_id
  ORDER BY CASE WHEN CAST(h.valid_from AT TIME ZONE 'UTC' AS DATE) <= o.date_ref THEN 0 ELSE 1 END,
           CASE WHEN CAST(h.valid_from AT TIME ZONE 'UTC' AS DATE) <= o.date_ref
                THEN -epoch_us(h.valid_from) ELSE epoch_us(h.valid_from) END) = 1"""
)

NORMALIZE_TYPES = """
SELECT contract_name, position, field_name, field_type,
       CAST(is_primary_key AS VARCHAR) AS is_primary_key, CAST(is_date_ref AS VARCHAR) AS is_date_ref
FROM field_contracts"""

PREVIEW_ROWS = (
    _with(_PREPARED_PURCHASES)
    + "SELECT * FROM prepared_purchases ORDER BY order_id ASC NULLS LAST, tech_update_date ASC LIMIT 20"
)
PREPARE_PURCHASES = _with(_PREPARED_PURCHASES) + "SELECT * FROM prepared_purchases"
PREPARE_ACCOUNTS = _with(_PREPARED_ACCOUNTS) + "SELECT * FROM prepared_accounts"
PREPARE_ORDER_LINES = _with(_CHECKED_ORDER_LINES) + "SELECT * FROM prepared_order_lines"
PREPARE_GOODS = _with(_PREPARED_GOODS) + "SELECT * FROM prepared_goods"
PURCHASES_FOR_DAY = _with(_PREPARED_PURCHASES) + "SELECT * FROM prepared_purchases WHERE date_ref = DATE '2020-11-27'"
PURCHASES_DAY_BACKFILL = (
    _with(_PREPARED_PURCHASES)
    + "SELECT * FROM prepared_purchases WHERE date_ref BETWEEN DATE '2020-01-01' AND DATE '2020-03-31'"
)
PURCHASES_LATEST_VERSION = _with(*_ALL) + "SELECT * FROM current_purchases"
ACCOUNTS_LATEST_VERSION = _with(*_ALL) + "SELECT * FROM current_accounts"
ORDER_LINES_MERGE = _with(*_ALL) + "SELECT * FROM current_order_lines"

STREAM_ORDER_FIRST_SEEN = (
    _with(_PREPARED_PURCHASES)
    + """
SELECT * FROM prepared_purchases
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY tech_update_date) = 1"""
)

STREAM_DAILY_ORDERS = (
    _with(_PREPARED_PURCHASES)
    + """
SELECT date_ref, count(DISTINCT order_id) AS nb_orders, count(*) AS nb_rows
FROM prepared_purchases
WHERE date_ref IS NOT NULL AND CAST(timezone('UTC', tech_update_date) AS DATE) <= date_ref + 7
GROUP BY date_ref"""
)

STREAM_REPEAT_BUYER_ALERTS = (
    _with(*_ALL)
    + """,
first_seen AS (
  SELECT p.order_id, a.customer_unique_id, min(p.tech_update_date) AS first_seen
  FROM prepared_purchases p
  JOIN current_accounts a ON a.customer_id = p.customer_id AND a.customer_unique_id IS NOT NULL
  GROUP BY p.order_id, a.customer_unique_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY first_seen) AS k,
         count(*) OVER (PARTITION BY customer_unique_id) AS nb_orders
  FROM first_seen)
SELECT customer_unique_id, first_seen AS became_repeat_at, nb_orders FROM ranked WHERE k = 2"""
)

SELLER_DAY_REVENUE_REPORT = (
    _with(*_BASE)
    + """
SELECT l.seller_id, p.date_ref, count(*) AS nb_lines, sum(l.price) AS revenue
FROM prepared_order_lines l JOIN prepared_purchases p ON l.order_id = p.order_id
GROUP BY l.seller_id, p.date_ref"""
)

REPEAT_BUYERS_MODEL = REPEAT_CUSTOMER_COUNT

MODEL_CATALOG = """
SELECT model_name, any_value(sources) AS sources, CAST(count(*) AS INTEGER) AS nb_steps,
       coalesce(list(step_name ORDER BY step_no) FILTER (WHERE step_type = 'FINAL'), []) AS final_steps,
       bool_and(step_type IN ('TMP', 'FINAL')) AND count(DISTINCT step_no) = count(*) AS valid
FROM model_steps GROUP BY model_name"""

_SALES_FACTS = f"""
sales_facts AS (
  SELECT l.order_id, l.order_item_id, o.date_ref,
         lower(regexp_replace(o.order_status, '^\\s+|\\s+$', '', 'g')) AS order_status, a.customer_unique_id,
         upper(regexp_replace(a.customer_state, '^\\s+|\\s+$', '', 'g')) AS customer_state,
         l.seller_id, l.product_id, l.category, l.price,
         CASE WHEN regexp_full_match(l.freight_value, '{_DECIMAL}') THEN TRY_CAST(l.freight_value AS DOUBLE) END AS freight
  FROM lines_with_category l
  LEFT JOIN current_purchases o ON o.order_id = l.order_id
  LEFT JOIN current_accounts a ON a.customer_id = o.customer_id)"""

SALES_FACTS = _with(*_ALL, _CATEGORIES, _SALES_FACTS) + "SELECT * FROM sales_facts"

SALES_FACTS_LOOKUP = _with(*_ALL, _CATEGORIES, _SALES_FACTS) + " UNION ALL ".join(
    f"SELECT '{column}' AS looked_up, * FROM sales_facts WHERE {column} = (SELECT min({column}) FROM sales_facts)"
    for column in ("seller_id", "product_id", "customer_unique_id")
)

SALES_CUBE = (
    _with(*_ALL, _CATEGORIES, _SALES_FACTS)
    + """,
monthly AS (SELECT *, date_trunc('month', date_ref)::DATE AS month FROM sales_facts)
SELECT month, customer_state, category, grouping(month) = 1 AS all_months, grouping(customer_state) = 1 AS all_states,
       grouping(category) = 1 AS all_categories, count(DISTINCT order_id) AS nb_orders, count(*) AS nb_lines,
       coalesce(sum(price), 0) AS revenue
FROM monthly GROUP BY CUBE (month, customer_state, category)"""
)

REVENUE_RESTATEMENTS = (
    _with(*_ALL)
    + """,
months AS (
  SELECT DISTINCT date_trunc('month', date_ref)::DATE AS month,
         date_trunc('month', date_ref) + INTERVAL 1 MONTH + INTERVAL 4 DAY AS closing
  FROM prepared_purchases WHERE date_ref IS NOT NULL),
known_orders AS (
  SELECT m.month, p.order_id, p.date_ref
  FROM months m JOIN prepared_purchases p ON p.tech_update_date::TIMESTAMP < m.closing
  QUALIFY row_number() OVER (PARTITION BY m.month, p.order_id ORDER BY p.tech_update_date DESC, p.date_ref DESC) = 1),
known_lines AS (
  SELECT m.month, l.order_id, l.price
  FROM months m JOIN prepared_order_lines l ON l.tech_update_date::TIMESTAMP < m.closing AND l.order_item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY m.month, l.order_id, l.order_item_id
                             ORDER BY l.tech_update_date DESC, l.price DESC NULLS LAST) = 1),
known_values AS (SELECT month, order_id, sum(price) AS value FROM known_lines GROUP BY ALL),
closed AS (
  SELECT o.month, count(*) AS orders, coalesce(sum(v.value), 0) AS revenue
  FROM known_orders o LEFT JOIN known_values v ON v.month = o.month AND v.order_id = o.order_id
  WHERE date_trunc('month', o.date_ref) = o.month GROUP BY o.month),
current_values AS (SELECT order_id, sum(price) AS value FROM current_order_lines GROUP BY order_id),
today AS (
  SELECT date_trunc('month', o.date_ref)::DATE AS month, count(*) AS orders, coalesce(sum(v.value), 0) AS revenue
  FROM current_purchases o LEFT JOIN current_values v USING (order_id) WHERE o.date_ref IS NOT NULL GROUP BY 1)
SELECT month, coalesce(c.orders, 0) AS closed_orders, coalesce(c.revenue, 0) AS closed_revenue,
       coalesce(t.orders, 0) AS current_orders, coalesce(t.revenue, 0) AS current_revenue
FROM closed c FULL JOIN today t USING (month)"""
)

_FIRST_ORDERS = """
first_orders AS (
  SELECT * FROM dated
  QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY date_ref, order_id) = 1)"""

CATEGORY_REPEAT_RATE = (
    _with(*_ALL, _FACTS, _COHORTS, _FIRST_ORDERS, _CATEGORIES)
    + """,
judged AS (
  SELECT f.order_id, EXISTS (
    SELECT 1 FROM dated d WHERE d.customer_unique_id = f.customer_unique_id
    AND d.date_ref > f.date_ref AND d.date_ref <= f.date_ref + 180) AS repeated
  FROM first_orders f)
SELECT category, count(*) AS first_orders, count(*) FILTER (WHERE repeated) AS repeated_orders,
       count(*) FILTER (WHERE repeated) / count(*) AS repeat_rate
FROM judged JOIN (SELECT DISTINCT order_id, category FROM lines_with_category) USING (order_id) GROUP BY category"""
)

REPEAT_BUYERS_BY_ZIP_REGION = (
    _with(*_ALL, _FACTS, _COHORTS, _FIRST_ORDERS)
    + """,
regions AS (
  SELECT f.customer_unique_id, regexp_replace(a.customer_zip_code_prefix, '^\\s+|\\s+$', '', 'g') AS prefix
  FROM first_orders f JOIN current_accounts a USING (customer_id))
SELECT CASE WHEN regexp_full_match(prefix, '[0-9]{1,5}') THEN left(lpad(prefix, 5, '0'), 2) END AS zip_region,
       count(*) AS nb_buyers, count(*) FILTER (WHERE n_orders >= 2) AS repeaters,
       count(*) FILTER (WHERE n_orders >= 2) / count(*) AS repeat_rate
FROM regions JOIN cohorts USING (customer_unique_id) GROUP BY 1"""
)

# Report name -> reference SQL.
BY_REPORT: dict[str, str] = {
    "orders_with_person": ORDERS_WITH_PERSON,
    "orders_per_person": ORDERS_PER_PERSON,
    "repeat_persons": REPEAT_PERSONS,
    "repeat_customer_accounts": REPEAT_CUSTOMER_ACCOUNTS,
    "repeat_customer_profiles": REPEAT_CUSTOMER_PROFILES,
    "repeat_customer_count": REPEAT_CUSTOMER_COUNT,
    "repeat_person_count": REPEAT_PERSON_COUNT,
    "daily_customer_stats": DAILY_CUSTOMER_STATS,
    "daily_customer_stats_backfill": DAILY_CUSTOMER_STATS_BACKFILL,
    "customer_lifetime_stats": CUSTOMER_LIFETIME_STATS,
    "rfm_scores": RFM_SCORES,
    "cohort_retention": COHORT_RETENTION,
    "repeat_rate_by_month": REPEAT_RATE_BY_MONTH,
    "days_between_orders": DAYS_BETWEEN_ORDERS,
    "top_customers": TOP_CUSTOMERS,
    "monthly_revenue": MONTHLY_REVENUE,
    "order_status_funnel": ORDER_STATUS_FUNNEL,
    "delivery_performance_by_state": DELIVERY_PERFORMANCE_BY_STATE,
    "freight_share_by_state": FREIGHT_SHARE_BY_STATE,
    "hourly_purchase_profile": HOURLY_PURCHASE_PROFILE,
    "basket_size_distribution": BASKET_SIZE_DISTRIBUTION,
    "category_revenue": CATEGORY_REVENUE,
    "product_rank_in_category": PRODUCT_RANK_IN_CATEGORY,
    "goods_missing_details": GOODS_MISSING_DETAILS,
    "price_outliers": PRICE_OUTLIERS,
    "co_purchased_products": CO_PURCHASED_PRODUCTS,
    "seller_revenue_ranking": SELLER_REVENUE_RANKING,
    "seller_customer_reach": SELLER_CUSTOMER_REACH,
    "seller_delivery_performance": SELLER_DELIVERY_PERFORMANCE,
    "heavy_hitter_sellers": HEAVY_HITTER_SELLERS,
    "sales_facts": SALES_FACTS,
    "sales_facts_lookup": SALES_FACTS_LOOKUP,
    "sales_cube": SALES_CUBE,
    "revenue_restatements": REVENUE_RESTATEMENTS,
    "category_repeat_rate": CATEGORY_REPEAT_RATE,
    "repeat_buyers_by_zip_region": REPEAT_BUYERS_BY_ZIP_REGION,
    "file_inventory": FILE_INVENTORY,
    "data_freshness": DATA_FRESHNESS,
    "exact_repeat_report": EXACT_REPEAT_REPORT,
    "validate_contracts": VALIDATE_CONTRACTS,
    "contract_audit": CONTRACT_AUDIT,
    "quarantine_order_lines": QUARANTINE_ORDER_LINES,
    "quarantine_summary": QUARANTINE_SUMMARY,
    "orphan_order_lines": ORPHAN_ORDER_LINES,
    "orders_without_lines": ORDERS_WITHOUT_LINES,
    "unmatched_purchase_accounts": UNMATCHED_PURCHASE_ACCOUNTS,
    "late_arrivals": LATE_ARRIVALS,
    "order_status_history": ORDER_STATUS_HISTORY,
    "accounts_address_history": ACCOUNTS_ADDRESS_HISTORY,
    "orders_with_address_at_purchase": ORDERS_WITH_ADDRESS_AT_PURCHASE,
    "normalize_types": NORMALIZE_TYPES,
    "preview_rows": PREVIEW_ROWS,
    "prepare_purchases": PREPARE_PURCHASES,
    "prepare_accounts": PREPARE_ACCOUNTS,
    "prepare_order_lines": PREPARE_ORDER_LINES,
    "prepare_goods": PREPARE_GOODS,
    "purchases_for_day": PURCHASES_FOR_DAY,
    "purchases_day_backfill": PURCHASES_DAY_BACKFILL,
    "purchases_latest_version": PURCHASES_LATEST_VERSION,
    "accounts_latest_version": ACCOUNTS_LATEST_VERSION,
    "order_lines_merge": ORDER_LINES_MERGE,
    "incremental_prepare_purchases": PURCHASES_LATEST_VERSION,
    "seller_day_revenue_report": SELLER_DAY_REVENUE_REPORT,
    "repeat_buyers_model": REPEAT_BUYERS_MODEL,
    "model_catalog": MODEL_CATALOG,
}
