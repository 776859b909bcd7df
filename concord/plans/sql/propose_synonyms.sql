-- Labels of two systems held by the same people, their mutual information, and the mutually best pairs.
WITH held AS (
  SELECT DISTINCT * FROM (
    SELECT 1 AS pos, 'salesforce' AS system, lower(email) AS person,
           CASE WHEN regexp_full_match(description, '\[seed:[^\]]*\] status=.+', 's')
                THEN regexp_extract(description, '^\[seed:[^\]]*\] status=(.+)$', 1, 's') END AS label FROM crm_contact
    UNION ALL SELECT 2, 'stripe', lower(c.email), h.status FROM billing_customer c
      JOIN billing_subscription_history h ON h.customer_id = c.id AND h.is_current
    UNION ALL SELECT 3, 'hubspot', lower(property_email), property_tk_current_sequence FROM marketing_contact)
  WHERE person <> '' AND label IS NOT NULL),
systems AS (SELECT DISTINCT pos, system FROM held),
both_known AS (
  SELECT a.system AS ls, b.system AS rs, p.person FROM systems a JOIN systems b ON a.pos < b.pos
  JOIN (SELECT DISTINCT person FROM held) p
    ON EXISTS (SELECT 1 FROM held h WHERE h.person = p.person AND h.system = a.system)
   AND EXISTS (SELECT 1 FROM held h WHERE h.person = p.person AND h.system = b.system)),
n AS (SELECT ls, rs, count(*) AS n FROM both_known GROUP BY ALL),
l AS (SELECT ls, rs, label, count(*) AS c FROM both_known k JOIN held h ON h.person = k.person AND h.system = k.ls GROUP BY ALL),
r AS (SELECT ls, rs, label, count(*) AS c FROM both_known k JOIN held h ON h.person = k.person AND h.system = k.rs GROUP BY ALL),
pairs AS (
  SELECT k.ls, k.rs, a.label AS ll, b.label AS rl, count(*) AS people FROM both_known k
  JOIN held a ON a.person = k.person AND a.system = k.ls JOIN held b ON b.person = k.person AND b.system = k.rs GROUP BY ALL),
cells AS (
  SELECT p.*, l.c AS lc, r.c AS rc, n.n, unnest([
    {'k': people, 'e': l.c * r.c}, {'k': l.c - people, 'e': l.c * (n.n - r.c)},
    {'k': r.c - people, 'e': (n.n - l.c) * r.c}, {'k': n.n - l.c - r.c + people, 'e': (n.n - l.c) * (n.n - r.c)}]) AS cell
  FROM pairs p JOIN l ON l.ls = p.ls AND l.rs = p.rs AND l.label = p.ll
  JOIN r ON r.ls = p.ls AND r.rs = p.rs AND r.label = p.rl JOIN n ON n.ls = p.ls AND n.rs = p.rs),
measured AS (
  SELECT ls, rs, ll, rl, people, lc, rc, people * n > lc * rc AS fits, round(coalesce(sum(
    CASE WHEN cell.k > 0 THEN cell.k / n * log2(cell.k * n / cell.e) END), 0), 9) AS bits
  FROM cells GROUP BY ls, rs, ll, rl, people, lc, rc, n)
SELECT ls AS left_system, ll AS left_label, rs AS right_system, rl AS right_label, CAST(people AS BIGINT) AS people,
       CAST(lc AS BIGINT) AS left_people, CAST(rc AS BIGINT) AS right_people, bits AS mutual_information,
       fits AND NOT EXISTS (SELECT 1 FROM measured o WHERE o.ls = m.ls AND o.rs = m.rs AND o.fits AND o.bits > m.bits
                            AND (o.ll = m.ll OR o.rl = m.rl)) AS proposed
FROM measured m
