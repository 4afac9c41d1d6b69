"""Reference SQL for the billing jobs, as an independent statement of their results.

Each constant is DuckDB SQL over the landed tables registered as views
under their own names, written in plain outer-join and EXISTS style rather
than the semi-join plans the jobs use. Evaluation time is 2025-03-01 00:00
UTC and the local zone is Asia/Yekaterinburg, the jobs' defaults.
Timestamps are returned as UTC wall-clock values.
"""

AS_OF = "TIMESTAMPTZ '2025-03-01 00:00:00+00'"
ZONE = "'Asia/Yekaterinburg'"

# Leading numeric prefix of a text attribute; NULL stays NULL, no number is 0.
_NUM = (
    "CASE WHEN {x} IS NULL THEN NULL ELSE coalesce(TRY_CAST(nullif(regexp_extract({x}, "
    "'^ *([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+))', 1), '') AS DECIMAL(28,8)), 0) END"
)


def _num(x: str) -> str:
    return _NUM.format(x=x)


def _off(x: str) -> str:
    return f"({x} IS NULL OR {x} = '0')"


PROFILE_CTE = """prof AS (
    SELECT uid,
           max(CASE WHEN "key" = 'ext_discount_extended' THEN "value" END) AS d_ext,
           max(CASE WHEN "key" = 'ext_discount_global' THEN "value" END) AS d_glob,
           max(CASE WHEN "key" = 'ext_discount_global_fixed' THEN "value" END) AS d_gfix,
           max(CASE WHEN "key" = 'ext_discount_packet' THEN "value" END) AS d_pack,
           max(CASE WHEN "key" = 'ext_discount_packet_fixed' THEN "value" END) AS d_pfix,
           max(CASE WHEN "key" = 'ext_discount_subs' THEN "value" END) AS d_subs,
           max(CASE WHEN "key" = 'ext_discount_device' THEN "value" END) AS d_dev
    FROM users_custom_fields
    WHERE "key" IN ('ext_discount_extended', 'ext_discount_global', 'ext_discount_global_fixed',
                    'ext_discount_packet', 'ext_discount_packet_fixed', 'ext_discount_subs',
                    'ext_discount_device')
    GROUP BY uid
)"""

RATED_CTES = f"""WITH {PROFILE_CTE},
rated AS (
    SELECT u.*, p.fixed, p.fixed_cost, p.fixed_cost2, p.razresh_minus, p.do_credit_vremen,
           p.do_credit_swing_date, pr.d_ext, pr.d_glob, pr.d_gfix, pr.d_pack, pr.d_pfix, pr.d_subs, pr.d_dev,
           CAST(CASE WHEN u.real_ip = 0 OR u.real_ipfree = 1 THEN 0
                     WHEN u.real_price = 0 THEN p.real_price END AS DECIMAL(18,6)) AS ip_fee
    FROM users u
    LEFT JOIN packets p ON p.gid = u.gid
    LEFT JOIN prof pr ON pr.uid = u.uid
),
charged AS (
    SELECT *,
           CAST(CASE WHEN {_off('d_ext')} THEN
                    CASE WHEN {_off('d_glob')} THEN 0
                         WHEN {_off('d_gfix')} THEN (fixed_cost + ip_fee) * {_num('d_glob')} * 0.01
                         ELSE {_num('d_glob')} END
                ELSE
                    CASE WHEN {_off('d_pack')} THEN 0
                         WHEN {_off('d_pfix')} THEN fixed_cost * {_num('d_pack')} * 0.01
                         ELSE {_num('d_pack')} END
                END AS DECIMAL(35,12)) AS discount
    FROM rated
),
due AS (
    SELECT *,
           CAST(fixed_cost + ip_fee - discount AS DECIMAL(38,12)) AS charge,
           CAST(deposit + CASE WHEN credit_unlimited = 1 THEN credit ELSE 0 END + razresh_minus
                AS DECIMAL(20,6)) AS funds6
    FROM charged
),
amt AS (
    SELECT *,
           CAST(funds6 AS DECIMAL(38,6)) AS funds,
           CASE WHEN CAST(funds6 - charge AS DECIMAL(38,12)) < 0
                THEN CAST(abs(round(CAST(funds6 - charge AS DECIMAL(38,12)), 2)) AS DECIMAL(38,2))
                ELSE CAST(0 AS DECIMAL(38,2)) END AS amount
    FROM due
)"""

DISCOUNT_PROFILE = f"""WITH {PROFILE_CTE}
SELECT uid, d_ext AS extended, d_glob AS "global", d_gfix AS global_fixed, d_pack AS packet,
       d_pfix AS packet_fixed, d_subs AS subs, d_dev AS device
FROM prof"""

MONTHLY_CHARGE = f"""{RATED_CTES}
SELECT uid, gid, fixed_cost, ip_fee, CAST(discount AS DECIMAL(38,12)) AS discount, charge FROM amt"""

AMOUNT_DUE = f"""{RATED_CTES}
SELECT uid, "user", sms_tel, funds, charge, amount FROM amt"""


def _local_day(days: int) -> str:
    shift = f"+ INTERVAL {days} DAY" if days >= 0 else f"- INTERVAL {-days} DAY"
    return f"day(timezone({ZONE}, {AS_OF} {shift}))"


_MONTHS = "['января','февраля','марта','апреля','мая','июня','июля','августа','сентября','октября','ноября','декабря']"
_DATE_TEXT = (
    f"CAST(day(timezone({ZONE}, {AS_OF} + INTERVAL 2 DAY)) AS VARCHAR) || ' ' || "
    f"list_extract({_MONTHS}, month(timezone({ZONE}, {AS_OF} + INTERVAL 2 DAY)))"
)
_BASE = "state = 1 AND fixed = 11 AND sms_tel IS NOT NULL AND sms_tel <> '' AND amount <> 0"
_PAYMENT = f"{_BASE} AND blocked = 0 AND date_abonka = {_local_day(2)}"
_BLOCK = f"{_BASE} AND blocked = 1 AND fixed_cost >= fixed_cost2 AND date_abonka = {_local_day(5)}"
_STOP = (
    f"{_BASE} AND blocked = 1 AND fixed_cost >= fixed_cost2 AND date_abonka = {_local_day(-1)} "
    f"AND EXISTS (SELECT 1 FROM bugh_plategi_stat b WHERE b.uid = amt.uid AND b.bughtypeid = 20 "
    f"AND b.date > {AS_OF} - INTERVAL 1 DAY AND b.date <= {AS_OF})"
)
_CREDIT = (
    f"{_BASE} AND credit <> 0 AND do_credit_vremen = 1 AND do_credit_swing_date = 1 "
    f"AND EXISTS (SELECT 1 FROM bugh_uslugi_stat s WHERE s.uid = amt.uid AND s.usluga IN (1, 2) "
    f"AND s.active = 1 AND day(timezone({ZONE}, s.date_start)) = {_local_day(-1)})"
)

PAYMENT_REMINDER_AUDIENCE = f"""{RATED_CTES}
SELECT uid, "user", sms_tel, amount, {_DATE_TEXT} AS date FROM amt WHERE {_PAYMENT}"""

DAILY_REMINDER_RUN = f"""{RATED_CTES}
SELECT 'payment' AS kind, uid, "user", sms_tel, amount, {_DATE_TEXT} AS date FROM amt WHERE {_PAYMENT}
UNION ALL SELECT 'block', uid, "user", sms_tel, amount, NULL FROM amt WHERE {_BLOCK}
UNION ALL SELECT 'stop', uid, "user", sms_tel, amount, NULL FROM amt WHERE {_STOP}
UNION ALL SELECT 'credit', uid, "user", sms_tel, amount, NULL FROM amt WHERE {_CREDIT}"""


def _orders(condition: str) -> str:
    return f"""{RATED_CTES},
base AS (SELECT coalesce(max(id), 0) AS top FROM payment_orders WHERE provider = 'bank_a'),
aud AS (SELECT uid, "user", sms_tel, amount, row_number() OVER (ORDER BY uid) AS n FROM amt WHERE {condition})
SELECT 'bank_a' AS provider, CAST(base.top + n AS BIGINT) AS id, uid AS user_id, "user", sms_tel,
       strftime(timezone({ZONE}, {AS_OF}), '%y%m') || CAST(base.top + n AS VARCHAR) AS order_id,
       CAST(amount AS DECIMAL(10,2)) AS order_price, CAST(amount * 100 AS BIGINT) AS amount_minor,
       timezone('UTC', {AS_OF} + INTERVAL 3 DAY) AS expires_at
FROM aud, base"""


PAYMENT_REMINDER_JOB = _orders(_PAYMENT)
BLOCK_WARNING_JOB = _orders(_BLOCK)
SUSPENSION_NOTICE_JOB = _orders(_STOP)
CREDIT_REMINDER_JOB = _orders(_CREDIT)

DIRECT_PAYMENT_LINKS = f"""{RATED_CTES}
SELECT uid, "user", sms_tel, amount, CAST(amount * 100 AS BIGINT) AS amount_minor,
       'https://pay.terminal.example/pay?lite-version=true&service=1000-01&%D0%9B_%D0%A1%D0%A7%D0%95%D0%A2='
       || "user" || '&amount=' || CAST(CAST(amount * 100 AS BIGINT) AS VARCHAR) AS url
FROM amt WHERE {_PAYMENT}"""

BILLING_DAY_SHIFT_JOB = f"""SELECT u.uid, u.gid, u.date_abonka AS old_day, {_local_day(-2)} AS new_day
FROM users u LEFT JOIN packets p ON p.gid = u.gid
WHERE u.state = 1 AND u.blocked = 0 AND p.fixed = 11 AND u.date_abonka = {_local_day(-1)}
  AND EXISTS (
    SELECT 1 FROM logs l
    WHERE l.uid = u.uid AND l.valuename = 'blocked'
      AND {_num('l.oldvalue')} = 0 AND {_num('l.newvalue')} = 1
      AND l.date > timezone('UTC', timezone('UTC', {AS_OF}) - INTERVAL 1 MONTH) AND l.date <= {AS_OF})"""

BIRTHDAY_BONUS_JOB = f"""WITH {PROFILE_CTE},
today AS (SELECT CAST(timezone({ZONE}, {AS_OF}) AS DATE) AS d)
SELECT '' AS misc_id, -1 AS category, u.uid AS user_ref, CAST(90.00 AS DECIMAL(10,2)) AS amount,
       timezone('UTC', {AS_OF}) AS creation_time, timezone('UTC', {AS_OF}) AS update_time
FROM users u CROSS JOIN today LEFT JOIN prof pr ON pr.uid = u.uid
WHERE u.state = 1 AND u.sms_tel IS NOT NULL AND u.sms_tel <> ''
  AND month(u.date_birth) = month(today.d) AND day(u.date_birth) = day(today.d)
  AND (({_off('pr.d_glob')} AND {_off('pr.d_ext')})
       OR (pr.d_ext = '1' AND {_off('pr.d_pack')} AND {_off('pr.d_subs')} AND {_off('pr.d_dev')}))
  AND NOT EXISTS (SELECT 1 FROM addons_pay_api a WHERE a.category = -1 AND a.user_ref = u.uid
                  AND CAST(timezone({ZONE}, a.creation_time) AS DATE) = today.d)"""

LATEST_OPEN_ORDER = f"""WITH open_orders AS (
    SELECT provider, user_id, id, order_id,
           row_number() OVER (PARTITION BY provider, user_id ORDER BY id DESC) AS rn
    FROM payment_orders
    WHERE ext_id IS NULL AND order_time > {AS_OF} - INTERVAL 10 SECOND AND order_time <= {AS_OF})
SELECT provider, user_id, id,
       CASE WHEN provider = 'bank_a'
            THEN coalesce(order_id, strftime(timezone({ZONE}, {AS_OF}), '%y%m') || CAST(id AS VARCHAR))
            ELSE CAST(id AS VARCHAR) END AS order_ref
FROM open_orders WHERE rn = 1"""

ORDER_REGISTRATION = """WITH latest AS (
    SELECT service, ref, body, transport_error,
           row_number() OVER (PARTITION BY service, ref ORDER BY ts DESC, reply_id DESC) AS rn
    FROM service_replies WHERE kind = 'register'
),
judged AS (
    SELECT o.provider, o.id, o.user_id, l.service IS NOT NULL AS has_reply, l.body, l.transport_error,
           CASE WHEN json_valid(l.body) AND json_type(l.body, '$.orderId') = 'VARCHAR'
                     AND json_extract_string(l.body, '$.orderId') <> ''
                THEN json_extract_string(l.body, '$.orderId') END AS order_ref,
           CASE WHEN json_valid(l.body) THEN json_extract_string(l.body, '$.formUrl') END AS form,
           CASE WHEN json_valid(l.body) THEN json_extract_string(l.body, '$.errorMessage') END AS err
    FROM payment_orders o
    LEFT JOIN latest l ON l.rn = 1 AND l.service = o.provider AND l.ref = CAST(o.id AS VARCHAR)
)
SELECT provider, id, user_id,
       CASE WHEN NOT has_reply THEN 'no_reply' WHEN order_ref IS NOT NULL THEN 'registered' ELSE 'rejected' END AS status,
       order_ref AS ext_id,
       CASE WHEN order_ref IS NOT NULL THEN form END AS form_url,
       CASE WHEN has_reply AND order_ref IS NULL THEN coalesce(transport_error, err, 'no orderId') END AS reason
FROM judged"""

_CATEGORY = "CASE provider WHEN 'bank_a' THEN 1 WHEN 'bank_b' THEN 2 END"

PENDING_ORDERS = f"""SELECT provider, id, user_id, ext_id, order_price FROM payment_orders o
WHERE ext_id IS NOT NULL AND order_time > {AS_OF} - INTERVAL 3 DAY AND order_time <= {AS_OF}
  AND NOT EXISTS (SELECT 1 FROM addons_pay_api a WHERE a.misc_id = o.ext_id AND a.category = {_CATEGORY}
                  AND a.creation_time > {AS_OF} - INTERVAL 3 DAY AND a.creation_time <= {AS_OF})"""

ORDER_SETTLEMENT_JOB = f"""WITH pending AS ({PENDING_ORDERS}),
latest AS (
    SELECT service, ref, body, transport_error,
           row_number() OVER (PARTITION BY service, ref ORDER BY ts DESC, reply_id DESC) AS rn
    FROM service_replies WHERE kind = 'status' AND ts <= {AS_OF}
),
judged AS (
    SELECT p.*, {_CATEGORY} AS category,
           CASE WHEN l.transport_error IS NULL AND json_valid(l.body) THEN
                CASE WHEN p.provider = 'bank_a' AND json_type(l.body, '$.orderStatus') IN ('UBIGINT', 'BIGINT')
                          THEN CAST(json_extract(l.body, '$.orderStatus') AS BIGINT) = 2
                     WHEN p.provider = 'bank_b' AND json_type(l.body, '$.status') IN ('UBIGINT', 'BIGINT')
                          THEN CAST(json_extract(l.body, '$.status') AS BIGINT) = 0
                END END AS paid
    FROM pending p JOIN latest l ON l.rn = 1 AND l.service = p.provider AND l.ref = p.ext_id
),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY category, ext_id ORDER BY id) AS k FROM judged WHERE paid
)
SELECT ext_id AS misc_id, CAST(category AS INTEGER) AS category, user_id AS user_ref, order_price AS amount,
       timezone('UTC', {AS_OF}) AS creation_time, timezone('UTC', {AS_OF}) AS update_time,
       'Оплата заказа ' || ext_id AS comment
FROM firsts f
WHERE k = 1"""

STALE_ORDER_JOB = f"""SELECT provider, id, ext_id,
       CASE provider WHEN 'bank_a' THEN 'https://pay.bank-a.example/form/'
                     WHEN 'bank_b' THEN 'https://pay.bank-b.example/form/' END || ext_id AS url
FROM payment_orders o
WHERE ext_id IS NOT NULL AND order_time > {AS_OF} - INTERVAL 9 DAY AND order_time < {AS_OF} - INTERVAL 3 DAY
  AND NOT EXISTS (SELECT 1 FROM addons_pay_api a WHERE a.misc_id = o.ext_id AND a.category = {_CATEGORY}
                  AND a.creation_time > {AS_OF} - INTERVAL 9 DAY AND a.creation_time < {AS_OF} - INTERVAL 3 DAY)"""

ORDER_RECONCILIATION = f"""WITH posts AS (
    SELECT category, misc_id, count(*) AS n, sum(amount) AS total
    FROM addons_pay_api WHERE creation_time <= {AS_OF} GROUP BY category, misc_id
)
SELECT o.provider, o.id, o.user_id, o.ext_id,
       CASE WHEN o.ext_id IS NULL THEN 'unregistered'
            WHEN coalesce(p.n, 0) > 0 THEN 'settled'
            WHEN o.order_time > {AS_OF} - INTERVAL 3 DAY THEN 'pending'
            ELSE 'stale' END AS state,
       CAST(coalesce(p.n, 0) AS BIGINT) AS postings,
       CAST(p.total AS DECIMAL(20,2)) AS paid_amount
FROM payment_orders o
LEFT JOIN posts p ON p.category = CASE o.provider WHEN 'bank_a' THEN 1 WHEN 'bank_b' THEN 2 END
                 AND p.misc_id = o.ext_id
WHERE o.order_time > {AS_OF} - INTERVAL 9 DAY AND o.order_time <= {AS_OF}"""

DUPLICATE_POSTINGS = """WITH paid AS (
    SELECT *, row_number() OVER (PARTITION BY category, misc_id ORDER BY record_id) AS k,
           count(*) OVER (PARTITION BY category, misc_id) AS n,
           sum(amount) OVER (PARTITION BY category, misc_id) AS total
    FROM addons_pay_api WHERE misc_id IS NOT NULL AND misc_id <> '' AND category >= 0
)
SELECT category, misc_id, user_ref, n AS postings, record_id AS first_record_id,
       CAST(total AS DECIMAL(20,2)) AS total_amount, CAST(total - amount AS DECIMAL(20,2)) AS excess_amount
FROM paid WHERE k = 1 AND n > 1"""

ORDER_CONVERSION = f"""WITH placed AS (
    SELECT *, CASE provider WHEN 'bank_a' THEN 1 WHEN 'bank_b' THEN 2 END AS category
    FROM payment_orders WHERE order_time <= {AS_OF}
),
flagged AS (
    SELECT p.*, p.ext_id IS NOT NULL AND EXISTS (
               SELECT 1 FROM addons_pay_api a
               WHERE a.misc_id = p.ext_id AND a.category = p.category AND a.creation_time <= {AS_OF}
                 AND a.creation_time > p.order_time AND a.creation_time <= p.order_time + INTERVAL 3 DAY) AS paid
    FROM placed p
)
SELECT provider, CAST(timezone({ZONE}, order_time) AS DATE) AS day, count(*) AS orders,
       count(ext_id) AS registered, count(*) FILTER (WHERE paid) AS paid,
       count(*) FILTER (WHERE ext_id IS NOT NULL AND NOT paid AND order_time <= {AS_OF} - INTERVAL 3 DAY) AS stale,
       CAST(sum(order_price) FILTER (WHERE paid) AS DECIMAL(20,2)) AS paid_amount
FROM flagged GROUP BY ALL"""

_UNASSIGNED = "(performer_ids IS NULL OR len(performer_ids) = 0)"

NEW_TICKET_ALERT_JOB = f"""SELECT count(*) AS new_tickets FROM tickets_tickets
WHERE {_UNASSIGNED} AND statustypeid NOT IN (2, 4)
  AND creationdate > {AS_OF} - INTERVAL 60 MINUTE AND creationdate <= {AS_OF}
HAVING count(*) > 0"""

AGEING_TICKET_ALERT_JOB = f"""SELECT count(*) AS ageing_tickets FROM tickets_tickets
WHERE {_UNASSIGNED} AND statustypeid <> 2
  AND creationdate > {AS_OF} - INTERVAL 30 DAY AND creationdate < {AS_OF} - INTERVAL 2 DAY
HAVING count(*) > 0"""

OVERNIGHT_TICKET_DIGEST = f"""SELECT 'new' AS kind, count(*) AS tickets FROM tickets_tickets
WHERE {_UNASSIGNED} AND statustypeid NOT IN (2, 4)
  AND creationdate > {AS_OF} - INTERVAL 840 MINUTE AND creationdate <= {AS_OF}
HAVING count(*) > 0
UNION ALL
SELECT 'ageing', count(*) FROM tickets_tickets
WHERE {_UNASSIGNED} AND statustypeid <> 2
  AND creationdate > {AS_OF} - INTERVAL 30 DAY AND creationdate < {AS_OF} - INTERVAL 2 DAY
HAVING count(*) > 0"""

TICKET_START_JOB = f"""SELECT ticketid, 3 AS new_status, timezone('UTC', {AS_OF}) AS inworkdate,
       CAST(1 AS BIGINT) AS inwork_by_stuffid, 'Состояние: Поставлен в работу' AS log_record,
       'Поставлен в работу автоматически' AS note
FROM tickets_tickets
WHERE statustypeid = 1 AND {_UNASSIGNED}
  AND creationdate > {AS_OF} - INTERVAL 3 DAY AND creationdate <= {AS_OF}"""

TICKET_CLOSE_JOB = f"""SELECT ticketid, 2 AS new_status, timezone('UTC', {AS_OF}) AS closingdate,
       CAST(1 AS BIGINT) AS closed_by_stuffid, 'Состояние: Закрыт' AS log_record,
       'Закрыт автоматически' AS note
FROM tickets_tickets
WHERE statustypeid = 4 AND performingdate > {AS_OF} - INTERVAL 3 DAY AND performingdate <= {AS_OF}"""

_KEY_LOGIN = "lower(regexp_replace(login, ' +$', ''))"
_KEY_USER = "lower(regexp_replace(u.\"user\", ' +$', ''))"

SUBSCRIBER_LOGIN_NOTICE_JOB = f"""SELECT u.sms_tel, min(u.uid) AS uid FROM users u
WHERE u.sms_tel IS NOT NULL AND u.sms_tel <> ''
  AND EXISTS (SELECT 1 FROM logs_auth_cabinet a WHERE a.auth_type = 'allowed' AND {_KEY_LOGIN} = {_KEY_USER}
              AND a.auth_date > {AS_OF} - INTERVAL 15 SECOND AND a.auth_date <= {AS_OF})
  AND NOT EXISTS (SELECT 1 FROM logs_auth_cabinet a WHERE a.auth_type = 'allowed' AND {_KEY_LOGIN} = {_KEY_USER}
              AND a.auth_date > {AS_OF} - INTERVAL 20 MINUTE AND a.auth_date < {AS_OF} - INTERVAL 15 SECOND)
GROUP BY u.sms_tel"""


def _offline(at: str, w: str) -> str:
    return f"""SELECT DISTINCT r.uid FROM radacct r
WHERE r.uid IN (SELECT uid FROM users)
  AND r.acctstoptime > {at} - INTERVAL {w} AND r.acctstoptime <= {at}
  AND NOT EXISTS (SELECT 1 FROM radacct x WHERE x.uid = r.uid
                  AND x.acctstoptime > {at} - 10 * INTERVAL {w} AND x.acctstoptime < {at} - INTERVAL {w})
  AND NOT EXISTS (SELECT 1 FROM radacct x WHERE x.uid = r.uid AND x.acctstarttime <= {at}
                  AND (x.acctstoptime IS NULL OR x.acctstoptime > {at}))"""


MASS_OUTAGE_ALERT_JOB = f"""SELECT count(*) AS offline FROM ({_offline(AS_OF, "'10 minutes'")}) d
HAVING count(*) >= 10"""

OUTAGE_HISTORY = """WITH runs AS (
    SELECT t FROM generate_series(TIMESTAMPTZ '2025-01-01 00:00:00+00', TIMESTAMPTZ '2025-02-28 23:50:00+00',
                                  INTERVAL 10 MINUTE) g(t)
    WHERE hour(timezone('Asia/Yekaterinburg', t)) BETWEEN 8 AND 23
),
stops AS (
    SELECT DISTINCT r.uid, runs.t FROM radacct r JOIN runs
      ON r.acctstoptime > runs.t - INTERVAL 10 MINUTE AND r.acctstoptime <= runs.t
    WHERE r.uid IN (SELECT uid FROM users)
),
fresh AS (
    SELECT s.* FROM stops s
    WHERE NOT EXISTS (SELECT 1 FROM radacct x WHERE x.uid = s.uid
                      AND x.acctstoptime > s.t - INTERVAL 100 MINUTE AND x.acctstoptime < s.t - INTERVAL 10 MINUTE)
      AND NOT EXISTS (SELECT 1 FROM radacct x WHERE x.uid = s.uid AND x.acctstarttime <= s.t
                      AND (x.acctstoptime IS NULL OR x.acctstoptime > s.t))
)
SELECT timezone('UTC', t) AS run_at, count(*) AS offline FROM fresh GROUP BY t HAVING count(*) >= 10"""

BOOST_NOTICE_JOB = f"""SELECT u.uid, u.sms_tel FROM users u
WHERE u.state = 1 AND u.sms_tel IS NOT NULL AND u.sms_tel <> ''
  AND EXISTS (SELECT 1 FROM bugh_uslugi_stat s WHERE s.uid = u.uid AND s.usluga = 3
              AND s.date_start >= {AS_OF} - INTERVAL 1 MINUTE AND s.date_start <= {AS_OF})"""


def _resets(service_test: str) -> str:
    return f"""WITH logins AS (
    SELECT DISTINCT u."user" FROM users u
    WHERE u.state = 1 AND EXISTS (SELECT 1 FROM bugh_uslugi_stat s WHERE s.uid = u.uid AND {service_test})
),
live AS (
    SELECT nasipaddress AS nasname, acctuniqueid AS item_id, username AS name,
           row_number() OVER (PARTITION BY nasipaddress, username
                              ORDER BY acctstarttime NULLS FIRST, radacctid) AS k
    FROM radacct WHERE acctstoptime IS NULL AND username IN (SELECT "user" FROM logins)
)
SELECT nasname, item_id, name FROM live WHERE k = 1"""


BOOST_START_RESET_JOB = _resets(
    f"s.usluga = 3 AND s.date_start >= {AS_OF} - INTERVAL 1 MINUTE AND s.date_start <= {AS_OF}"
)
BOOST_END_RESET_JOB = _resets(
    f"s.usluga = 3 AND s.active = 0 AND s.date_stop >= {AS_OF} - INTERVAL 7 MINUTE AND s.date_stop <= {AS_OF}"
)

SESSION_FLUSH_JOB = """SELECT DISTINCT nasipaddress AS nasname, 'session' AS kind, acctuniqueid AS item_id
FROM radacct WHERE acctstoptime IS NULL"""

QUEUE_FLUSH_JOB = """SELECT DISTINCT nasipaddress AS nasname, 'queue' AS kind, username AS item_id
FROM radacct WHERE acctstoptime IS NULL"""

BIRTHDAY_GREETING_JOB = f"""WITH today AS (SELECT CAST(timezone({ZONE}, {AS_OF}) AS DATE) AS d),
born AS (
    SELECT u.* FROM users u, today
    WHERE u.state IN (1, 2) AND u.sms_tel IS NOT NULL AND u.sms_tel <> ''
      AND month(u.date_birth) = month(today.d) AND day(u.date_birth) = day(today.d)
),
first AS (SELECT sms_tel, min(uid) AS uid FROM born GROUP BY sms_tel)
SELECT f.sms_tel, f.uid,
       CASE WHEN strpos(b.fio, ' ') = 0 THEN b.fio ELSE substr(b.fio, strpos(b.fio, ' ') + 1) END AS name,
       CAST(CAST(('0x' || substr(md5(f.sms_tel || ':greetings'), 1, 8)) AS BIGINT) % 10 AS INTEGER) AS variant
FROM first f JOIN born b ON b.uid = f.uid"""

NEW_YEAR_GREETING_JOB = """SELECT sms_tel, min(uid) AS uid, 2025 AS next_year FROM users
WHERE month(timezone('Asia/Yekaterinburg', TIMESTAMPTZ '2024-12-31 06:00:00+00')) = 12
  AND state IN (1, 2) AND sms_tel IS NOT NULL AND sms_tel <> ''
GROUP BY sms_tel"""


def _inventory(service: str) -> str:
    return f"""WITH valid AS (
    SELECT reply_id, ts, body FROM service_replies
    WHERE service = '{service}' AND kind = 'inventory' AND ts <= {AS_OF} AND json_valid(body)
      AND json_type(body, '$.code') IN ('UBIGINT', 'BIGINT') AND CAST(json_extract(body, '$.code') AS BIGINT) = 0
      AND json_type(body, '$.result') = 'ARRAY'
),
newest AS (SELECT body FROM valid ORDER BY ts DESC, reply_id DESC LIMIT 1)
SELECT json_extract_string(item, '$[0]') AS first_value
FROM newest, unnest(CAST(json_extract(body, '$.result') AS JSON[])) AS t(item)"""


DEVICE_REGISTRY_REFRESH_JOB = f"""SELECT first_value AS username, 'Auth-Type' AS attribute, ':=' AS op, 'Accept' AS value
FROM ({_inventory('devices')})"""

ROUTER_REGISTRY_REFRESH_JOB = f"""SELECT first_value AS nasname, 'configured-secret' AS secret
FROM ({_inventory('routers')})"""

LOAD_SUBSCRIBERS = """SELECT * FROM users
WHERE uid IS NOT NULL AND uid IN (SELECT uid FROM users GROUP BY uid HAVING count(*) = 1)"""

# Query name -> reference SQL.
_SESSIONS = """s AS (
    SELECT * FROM radacct QUALIFY row_number() OVER (PARTITION BY acctuniqueid ORDER BY radacctid DESC) = 1
)"""

STALE_SESSIONS = f"""WITH {_SESSIONS},
k AS (SELECT *, lower(rtrim(username, ' ')) AS login FROM s WHERE acctstarttime <= {AS_OF})
SELECT a.acctuniqueid, a.radacctid, a.uid, a.username, a.nasipaddress,
       a.acctstarttime AT TIME ZONE 'UTC', min(b.acctstarttime) AT TIME ZONE 'UTC'
FROM k a JOIN k b ON b.login = a.login AND b.nasipaddress = a.nasipaddress AND b.acctstarttime > a.acctstarttime
WHERE a.acctstoptime IS NULL
GROUP BY ALL"""

# Online time by a sweep over session bounds rather than merged intervals.
TRAFFIC_USAGE = f"""WITH {_SESSIONS},
e AS (
    SELECT uid, acctstarttime AT TIME ZONE {ZONE} AS a,
           least(coalesce(acctstoptime, {AS_OF}), {AS_OF}) AT TIME ZONE {ZONE} AS b,
           acctinputoctets AS i, acctoutputoctets AS o
    FROM s WHERE uid IS NOT NULL AND acctstarttime <= {AS_OF}
),
p AS (
    SELECT uid, d, greatest(a, d) AS lo, least(b, d + INTERVAL 1 DAY) AS hi, date_trunc('day', b) = d AS ended, i, o
    FROM (SELECT *, unnest(generate_series(date_trunc('day', a)::TIMESTAMP, date_trunc('day', b)::TIMESTAMP,
                                           INTERVAL 1 DAY)) AS d
          FROM e WHERE b >= a)
),
bounds AS (
    SELECT uid, d, t, sum(x) AS x
    FROM (SELECT uid, d, lo AS t, 1 AS x FROM p UNION ALL SELECT uid, d, hi, -1 FROM p) GROUP BY ALL
),
steps AS (
    SELECT uid, d, t, sum(x) OVER w AS open, lead(t) OVER w AS upto
    FROM bounds WINDOW w AS (PARTITION BY uid, d ORDER BY t)
),
online AS (SELECT uid, d, sum(CASE WHEN open > 0 THEN epoch_us(upto) - epoch_us(t) ELSE 0 END) AS us FROM steps GROUP BY ALL)
SELECT p.uid, p.d::DATE, CAST(any_value(us) / 1000000.0 AS DECIMAL(18,6)), count(*) FILTER (ended),
       CAST(coalesce(sum(i) FILTER (ended), 0) AS DECIMAL(38,0)), CAST(coalesce(sum(o) FILTER (ended), 0) AS DECIMAL(38,0))
FROM p JOIN online USING (uid, d)
GROUP BY p.uid, p.d"""

LOGIN_ATTACKS = f"""WITH l AS (
    SELECT u.uid, a.auth_type, a.auth_date, a.ip
    FROM users u JOIN logs_auth_cabinet a ON lower(rtrim(u."user", ' ')) = lower(rtrim(a.login, ' '))
    WHERE a.auth_date <= {AS_OF} AND rtrim(a.login, ' ') <> ''
),
d AS (SELECT DISTINCT uid, auth_date, ip FROM l WHERE auth_type = 'denied'),
b AS (
    SELECT *, coalesce(auth_date - lag(auth_date) OVER (PARTITION BY uid ORDER BY auth_date) > INTERVAL 10 MINUTE, true) AS first
    FROM d
),
n AS (SELECT *, count(*) FILTER (first) OVER (PARTITION BY uid ORDER BY auth_date) AS series FROM b),
g AS (
    SELECT uid, min(auth_date) AS a, max(auth_date) AS z, count(*) AS attempts, count(DISTINCT ip) AS addresses
    FROM n GROUP BY uid, series HAVING count(*) >= 3
)
SELECT uid, a AT TIME ZONE 'UTC', z AT TIME ZONE 'UTC', attempts, addresses,
       EXISTS (SELECT 1 FROM l WHERE l.uid = g.uid AND l.auth_type = 'allowed' AND l.auth_date >= g.a
               AND l.auth_date <= g.z + INTERVAL 10 MINUTE)
FROM g"""

MISSING_RECEIPTS = """SELECT * FROM (
    SELECT p.record_id, p.user_ref, p.category, p.amount, p.creation_time AT TIME ZONE 'UTC',
           CASE WHEN count(DISTINCT r.ext_id) FILTER (r.state = 'done') > 1 THEN 'repeated'
                WHEN count(*) FILTER (r.state = 'done') > 0 THEN NULL
                WHEN count(r.int_id) = 0 THEN 'missing'
                WHEN count(*) FILTER (r.state = 'error') = count(*) THEN 'failed'
                ELSE 'unfinished' END AS problem
    FROM addons_pay_api p LEFT JOIN receipts r ON r.int_id = CAST(p.record_id AS VARCHAR)
    WHERE p.category > 0 AND p.amount > 0
    GROUP BY ALL
) WHERE problem IS NOT NULL"""

REMINDER_EFFECT = f"""WITH r AS (
    SELECT sms_id, uid, sms_send_datetime AS sent FROM sms_logs
    WHERE uid IS NOT NULL AND contains(sms_text, 'https://pay.') AND coalesce(sms_error_text, '') = ''
      AND sms_send_datetime <= {AS_OF}
),
p AS (
    SELECT * FROM addons_pay_api WHERE category > 0 AND creation_time <= {AS_OF}
    QUALIFY coalesce(misc_id, '') = ''
         OR row_number() OVER (PARTITION BY category, misc_id ORDER BY creation_time, record_id) = 1
),
m AS (
    SELECT p.record_id, p.amount, p.creation_time, r.sms_id, r.sent
    FROM p JOIN r ON r.uid = p.user_ref AND r.sent <= p.creation_time
    QUALIFY row_number() OVER (PARTITION BY p.record_id ORDER BY r.sent DESC, r.sms_id DESC) = 1
),
c AS (SELECT sms_id, sum(amount) AS amount FROM m WHERE creation_time < sent + INTERVAL 72 HOUR GROUP BY sms_id)
SELECT CAST(r.sent AT TIME ZONE {ZONE} AS DATE), count(*), count(c.sms_id), CAST(coalesce(sum(c.amount), 0) AS DECIMAL(38,2))
FROM r LEFT JOIN c USING (sms_id)
GROUP BY 1"""


def _past(field: str, kind: str | None = None) -> str:
    old = "c.oldvalue"
    if kind:
        pattern = "^ *([+-]?[0-9]+)" if kind == "INT" else "^ *([+-]?[0-9]+([.][0-9]+)?)"
        digits = f"regexp_extract({old}, '{pattern}', 1)"
        old = f"CASE WHEN {old} IS NULL THEN NULL WHEN {digits} = '' THEN 0 ELSE TRY_CAST({digits} AS {kind}) END"
    mine = f"FROM changes c WHERE c.uid = u.uid AND c.valuename = '{field}'"
    return f"CASE WHEN EXISTS (SELECT 1 {mine}) THEN (SELECT {old} {mine}) ELSE u.{field} END"


SUBSCRIBERS_AS_OF = f"""WITH changes AS (
    SELECT uid, valuename, oldvalue FROM logs WHERE logtypeid = 1 AND date > TIMESTAMPTZ '2025-02-15 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY uid, valuename ORDER BY date, oldvalue DESC NULLS LAST) = 1
)
SELECT u.uid, {_past('state', 'INT')}, {_past('blocked', 'INT')}, {_past('gid', 'INT')},
    {_past('date_abonka', 'INT')}, {_past('deposit', 'DECIMAL(18,6)')}, {_past('credit', 'DECIMAL(18,6)')},
    {_past('fio')}, {_past('sms_tel')}
FROM users u"""

LINKED_DEBTORS = """WITH RECURSIVE phones AS (
    SELECT DISTINCT uid, right(digits, 10) AS phone
    FROM (SELECT uid, regexp_replace(sms_tel, '[^0-9]', '', 'g') AS digits FROM users
          UNION ALL SELECT uid, regexp_replace(sms_phone, '[^0-9]', '', 'g') FROM sms_logs SEMI JOIN users USING (uid))
    WHERE length(digits) >= 10
),
links AS (SELECT DISTINCT a.uid AS a, b.uid AS b FROM phones a JOIN phones b USING (phone)),
reach(uid, other) AS (
    SELECT uid, uid FROM users UNION SELECT links.b, reach.other FROM reach JOIN links ON links.a = reach.uid
),
groups AS (SELECT uid, min(other) AS group_id FROM reach GROUP BY uid),
debts AS (
    SELECT group_id, count(*) AS debtors, -sum(deposit) AS debt
    FROM users JOIN groups USING (uid) WHERE blocked = 1 AND deposit < 0 GROUP BY group_id
)
SELECT uid, group_id, debtors, CAST(debt AS DECIMAL(38,6))
FROM users JOIN groups USING (uid) JOIN debts USING (group_id) WHERE state = 1 AND blocked = 0"""

UNANSWERED_TICKETS = f"""SELECT t.ticketid, t.useruid, min(m.date) AT TIME ZONE 'UTC', count(*), coalesce(len(t.performer_ids), 0) > 0
FROM tickets_tickets t JOIN tickets_messages m USING (ticketid)
WHERE t.show_ticket_to_user = 1 AND t.statustypeid NOT IN (2, 4) AND m.stuffid = 0 AND m.useruid <> 0 AND m.date <= {AS_OF}
  AND NOT EXISTS (SELECT 1 FROM tickets_messages a WHERE a.ticketid = t.ticketid AND a.stuffid <> 0
                  AND a.date >= m.date AND a.date <= {AS_OF})
GROUP BY t.ticketid, t.useruid, t.performer_ids"""

WOMENS_DAY = """WITH one AS (
    SELECT sms_tel, uid, CASE WHEN contains(fio, ' ') THEN substr(fio, strpos(fio, ' ') + 1) ELSE fio END AS name
    FROM users WHERE state IN (1, 2) AND sms_tel <> ''
    QUALIFY row_number() OVER (PARTITION BY sms_tel ORDER BY uid) = 1
)
SELECT sms_tel, uid, name FROM one
WHERE split_part(name, ' ', 1) IN (SELECT first_name FROM names WHERE country = 'RU' AND gender = 'female')"""

INCOME_FORECAST = f"""{RATED_CTES}
SELECT d::DATE AS day, count(a.uid), count(*) FILTER (a.uid IS NOT NULL AND a.charge IS NULL),
       CAST(coalesce(sum(a.charge), 0) AS DECIMAL(38,12)), count(*) FILTER (a.amount > 0),
       CAST(coalesce(sum(a.amount), 0) AS DECIMAL(38,2))
FROM generate_series(DATE '2025-03-02', DATE '2025-03-31', INTERVAL 1 DAY) g(d)
LEFT JOIN amt a ON a.state = 1 AND a.blocked = 0 AND a.fixed = 11 AND a.date_abonka = day(d)
GROUP BY d"""

PAYMENT_AUDIT = """WITH o AS (
    SELECT provider, ext_id, CASE provider WHEN 'bank_a' THEN 1 WHEN 'bank_b' THEN 2 END AS category,
           min(id) AS id, arg_min(user_id, id) AS user_id, arg_min(order_price, id) AS order_price
    FROM payment_orders WHERE ext_id IS NOT NULL GROUP BY provider, ext_id
),
judged AS (
    SELECT o.*,
           (SELECT count(*) FROM addons_pay_api a WHERE a.category = o.category AND a.misc_id = o.ext_id) AS credits,
           (SELECT count(*) FROM addons_pay_api a WHERE a.category = o.category AND a.misc_id = o.ext_id
                   AND a.user_ref IS DISTINCT FROM o.user_id) AS others,
           order_price - coalesce((SELECT sum(amount) FROM addons_pay_api a
                                   WHERE a.category = o.category AND a.misc_id = o.ext_id), 0) AS gap,
           EXISTS (SELECT 1 FROM service_replies r WHERE r.kind = 'status' AND r.service = o.provider AND r.ref = o.ext_id
                   AND r.transport_error IS NULL AND json_valid(r.body)
                   AND CASE o.provider WHEN 'bank_a' THEN json_type(r.body, '$.orderStatus') IN ('UBIGINT', 'BIGINT')
                                            AND CAST(json_extract(r.body, '$.orderStatus') AS VARCHAR) = '2'
                                       ELSE json_type(r.body, '$.status') IN ('UBIGINT', 'BIGINT')
                                            AND CAST(json_extract(r.body, '$.status') AS VARCHAR) = '0' END) AS paid
    FROM o
)
SELECT 'order', provider, id, user_id, ext_id,
       CASE WHEN credits = 0 THEN 'not_credited' WHEN others > 0 THEN 'other_subscriber' ELSE 'amount' END, CAST(gap AS DECIMAL(38,2))
FROM judged WHERE (credits = 0 AND paid) OR (credits > 0 AND (others > 0 OR gap <> 0))
UNION ALL
SELECT 'ledger', CASE category WHEN 1 THEN 'bank_a' ELSE 'bank_b' END, record_id, user_ref, misc_id, 'no_order',
       CAST(-coalesce(amount, 0) AS DECIMAL(38,2))
FROM addons_pay_api a WHERE category IN (1, 2)
  AND NOT EXISTS (SELECT 1 FROM o WHERE o.category = a.category AND o.ext_id = a.misc_id)"""

ROUTER_OUTAGES = f"""WITH s AS (
    SELECT uid, nasipaddress AS nas, acctstarttime AS a, acctstoptime AS b FROM radacct
    QUALIFY row_number() OVER (PARTITION BY acctuniqueid ORDER BY radacctid DESC) = 1
),
ok AS (SELECT * FROM s WHERE uid IS NOT NULL AND a <= {AS_OF} AND (b IS NULL OR b >= a)),
hit AS (
    SELECT DISTINCT nas, uid, w, w + INTERVAL 10 MINUTE AS e
    FROM (SELECT *, time_bucket(INTERVAL 10 MINUTE, b - INTERVAL 1 MICROSECOND) AS w FROM ok WHERE b IS NOT NULL)
    WHERE a <= w AND w + INTERVAL 10 MINUTE <= {AS_OF}
),
big AS (SELECT nas, w FROM hit GROUP BY nas, w HAVING count(*) >= 10),
gone AS (
    SELECT h.*, (SELECT max(b) FROM ok WHERE ok.uid = h.uid AND b <= h.e) AS gone_at,
           (SELECT min(a) FROM ok WHERE ok.uid = h.uid AND a > h.e) AS back_at
    FROM hit h JOIN big USING (nas, w)
    WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.uid = h.uid AND a <= h.e AND (b IS NULL OR b > h.e))
),
cut AS (
    SELECT nas, w, count(*) AS dropped, count(back_at) AS returned,
           sum(epoch_us(coalesce(back_at, {AS_OF})) - epoch_us(gone_at)) AS lost
    FROM gone GROUP BY nas, w HAVING count(*) >= 10
),
seen AS (
    SELECT c.nas, c.w, count(DISTINCT ok.uid) AS online FROM cut c JOIN ok ON ok.nas = c.nas AND a <= c.w AND (b IS NULL OR b > c.w)
    GROUP BY c.nas, c.w
)
SELECT nas, w AT TIME ZONE 'UTC', online, dropped, returned, CAST(CAST(lost AS DECIMAL(32,0)) * 0.000001 AS DECIMAL(38,6))
FROM cut JOIN seen USING (nas, w) WHERE dropped >= 0.2 * online"""

TICKET_RESPONSES = f"""WITH t AS (
    SELECT CAST(date_trunc('week', timezone({ZONE}, creationdate)) AS DATE) AS week,
           (SELECT min(epoch_us(m.date)) FROM tickets_messages m WHERE m.ticketid = t.ticketid AND m.stuffid <> 0
            AND m.date >= t.creationdate AND m.date <= {AS_OF}) - epoch_us(creationdate) AS wait
    FROM tickets_tickets t WHERE creationdate <= {AS_OF}
)
SELECT week, count(*), count(wait), CAST(quantile_disc(wait, 0.5) * 0.000001 AS DECIMAL(18,6)),
       CAST(quantile_disc(wait, 0.9) * 0.000001 AS DECIMAL(18,6))
FROM t GROUP BY week"""

UNWARNED_BLOCKS = f"""WITH b AS (
    SELECT DISTINCT uid, date, u.sms_tel FROM logs JOIN users u USING (uid)
    WHERE valuename = 'blocked' AND date <= {AS_OF} AND {_num('oldvalue')} = 0 AND {_num('newvalue')} = 1
),
r AS (
    SELECT b.uid, b.date, bool_or(coalesce(sms_error_text, '') = '') AS delivered,
           last(sms_error_text ORDER BY sms_send_datetime, sms_id) AS last_error
    FROM b JOIN sms_logs s ON s.uid = b.uid AND contains(sms_text, 'https://pay.')
     AND sms_send_datetime >= b.date - INTERVAL 5 DAY AND sms_send_datetime < b.date
    GROUP BY b.uid, b.date
)
SELECT b.uid, b.date AT TIME ZONE 'UTC',
       CASE WHEN r.uid IS NOT NULL THEN 'failed' WHEN coalesce(sms_tel, '') = '' THEN 'no_phone' ELSE 'not_sent' END, last_error
FROM b LEFT JOIN r ON r.uid = b.uid AND r.date = b.date WHERE NOT coalesce(delivered, false)"""

EXPECTED = {
    "income_forecast_job": INCOME_FORECAST,
    "payment_audit_job": PAYMENT_AUDIT,
    "router_outage_job": ROUTER_OUTAGES,
    "ticket_response_report": TICKET_RESPONSES,
    "unwarned_block_job": UNWARNED_BLOCKS,
    "discount_profile": DISCOUNT_PROFILE,
    "monthly_charge": MONTHLY_CHARGE,
    "amount_due": AMOUNT_DUE,
    "payment_reminder_audience": PAYMENT_REMINDER_AUDIENCE,
    "daily_reminder_run": DAILY_REMINDER_RUN,
    "payment_reminder_job": PAYMENT_REMINDER_JOB,
    "block_warning_job": BLOCK_WARNING_JOB,
    "suspension_notice_job": SUSPENSION_NOTICE_JOB,
    "credit_reminder_job": CREDIT_REMINDER_JOB,
    "direct_payment_links": DIRECT_PAYMENT_LINKS,
    "billing_day_shift_job": BILLING_DAY_SHIFT_JOB,
    "birthday_bonus_job": BIRTHDAY_BONUS_JOB,
    "latest_open_order": LATEST_OPEN_ORDER,
    "order_registration": ORDER_REGISTRATION,
    "pending_orders": PENDING_ORDERS,
    "order_settlement_job": ORDER_SETTLEMENT_JOB,
    "stale_order_job": STALE_ORDER_JOB,
    "order_reconciliation": ORDER_RECONCILIATION,
    "duplicate_postings": DUPLICATE_POSTINGS,
    "order_conversion": ORDER_CONVERSION,
    "new_ticket_alert_job": NEW_TICKET_ALERT_JOB,
    "ageing_ticket_alert_job": AGEING_TICKET_ALERT_JOB,
    "overnight_ticket_digest": OVERNIGHT_TICKET_DIGEST,
    "ticket_start_job": TICKET_START_JOB,
    "ticket_close_job": TICKET_CLOSE_JOB,
    "subscriber_login_notice_job": SUBSCRIBER_LOGIN_NOTICE_JOB,
    "mass_outage_alert_job": MASS_OUTAGE_ALERT_JOB,
    "outage_history": OUTAGE_HISTORY,
    "boost_notice_job": BOOST_NOTICE_JOB,
    "boost_start_reset_job": BOOST_START_RESET_JOB,
    "boost_end_reset_job": BOOST_END_RESET_JOB,
    "session_flush_job": SESSION_FLUSH_JOB,
    "queue_flush_job": QUEUE_FLUSH_JOB,
    "birthday_greeting_job": BIRTHDAY_GREETING_JOB,
    "new_year_greeting_job": NEW_YEAR_GREETING_JOB,
    "device_registry_refresh_job": DEVICE_REGISTRY_REFRESH_JOB,
    "router_registry_refresh_job": ROUTER_REGISTRY_REFRESH_JOB,
    "load_subscribers": LOAD_SUBSCRIBERS,
    "stale_session_job": STALE_SESSIONS,
    "traffic_usage_job": TRAFFIC_USAGE,
    "login_attack_alert_job": LOGIN_ATTACKS,
    "missing_receipt_job": MISSING_RECEIPTS,
    "reminder_effect_report": REMINDER_EFFECT,
    "subscribers_as_of": SUBSCRIBERS_AS_OF,
    "linked_debtor_job": LINKED_DEBTORS,
    "unanswered_ticket_job": UNANSWERED_TICKETS,
    "womens_day_greeting_job": WOMENS_DAY,
}
