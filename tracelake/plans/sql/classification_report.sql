WITH log AS (
  SELECT case_id, activity FROM fine_events WHERE case_id IS NOT NULL AND activity IS NOT NULL
), labels AS (
  SELECT case_id, CASE WHEN bool_or(activity = 'Payment') THEN 0
                       WHEN bool_or(activity = 'Send for Credit Collection') THEN 1 ELSE -1 END AS label
  FROM log GROUP BY case_id
), cur AS (
  SELECT model, case_id, probability, scored_at, score_id FROM (
    SELECT *, row_number() OVER (PARTITION BY model, case_id ORDER BY scored_at DESC, score_id DESC) AS r
    FROM case_scores) WHERE r = 1
), scored AS (
  SELECT c.model, c.case_id, b.label, c.probability, CASE WHEN c.probability >= 0.5 THEN 1 ELSE 0 END AS prediction
  FROM cur c JOIN labels b USING (case_id) WHERE c.probability IS NOT NULL AND b.label IN (0, 1)
), conf AS (
  SELECT model, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
  FROM scored GROUP BY model
), auc AS (
  SELECT s1.model, count(*) FILTER (WHERE s1.probability > s0.probability) + 0.5 * count(*) FILTER (WHERE s1.probability = s0.probability) AS w,
         count(*) AS pairs
  FROM scored s1 JOIN scored s0 ON s1.model = s0.model AND s1.label = 1 AND s0.label = 0 GROUP BY s1.model
), cmp AS (
  SELECT c.model,
         CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
         a.w / a.pairs AS auc,
         tp + fp + fn + tn AS n_cases
  FROM conf c LEFT JOIN auc a USING (model)
),
r AS (SELECT model,
  CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
  CASE WHEN 2 * tn + fn + fp = 0 THEN 0.0 ELSE 2 * tn / (2 * tn + fn + fp) END AS f0,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
  tn + fp AS s0, tp + fn AS s1, tp + tn AS correct FROM conf)
SELECT model, '0' AS row, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM r UNION ALL
SELECT model, '1', p1, r1, f1, s1 FROM r UNION ALL
SELECT model, 'accuracy', NULL, NULL, CASE WHEN s0 + s1 = 0 THEN 0.0 ELSE correct / (s0 + s1) END, s0 + s1 FROM r UNION ALL
SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1 FROM r UNION ALL
SELECT model, 'weighted avg',
  CASE WHEN s0 + s1 = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / (s0 + s1) END,
  CASE WHEN s0 + s1 = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / (s0 + s1) END,
  CASE WHEN s0 + s1 = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / (s0 + s1) END, s0 + s1 FROM r
