"""What the reviews of scores, help and engagement return, stated in DuckDB SQL over the source tables."""

SCORE_OUTCOME_REVIEW_SQL = """
WITH scored AS (
  SELECT r.term_id, r.overall_risk_score AS score, r.risk_category IN ('High', 'Critical') AS flagged,
    s.student_id NOT IN (SELECT student_id FROM enrollments WHERE term_id = 20) AS gone,
    s.first_generation_student, s.international_student, s.classification
  FROM students s JOIN risk_scores r USING (student_id)
  WHERE r.term_id IN (16, 17, 18) AND s.enrollment_status IS DISTINCT FROM 'Graduated'
  QUALIFY row_number() OVER (PARTITION BY student_id, r.term_id ORDER BY score_calculation_date, risk_score_id) = 1),
grouped AS (
  SELECT *, 'all' AS dimension, NULL::VARCHAR AS value FROM scored
  UNION ALL SELECT *, 'first_generation_student', first_generation_student::VARCHAR FROM scored
  UNION ALL SELECT *, 'international_student', international_student::VARCHAR FROM scored
  UNION ALL SELECT *, 'classification', classification FROM scored),
pairs AS (
  SELECT a.term_id, a.dimension, a.value,
    avg(CASE WHEN a.score > b.score THEN 1 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS auc
  FROM grouped a JOIN grouped b ON a.term_id = b.term_id AND a.dimension = b.dimension
    AND a.value IS NOT DISTINCT FROM b.value AND a.gone AND NOT b.gone
  GROUP BY ALL),
counts AS (
  SELECT term_id, dimension, value, count(*) AS students, count(*) FILTER (gone) AS departed,
    count(*) FILTER (flagged) AS flagged, count(*) FILTER (gone AND flagged) AS caught
  FROM grouped GROUP BY ALL)
SELECT c.*, coalesce(caught / nullif(departed, 0), 0) AS recall, coalesce(caught / nullif(flagged, 0), 0) AS precision,
  coalesce((flagged - caught) / nullif(students - departed, 0), 0) AS false_alarm_rate, p.auc
FROM counts c LEFT JOIN pairs p ON c.term_id = p.term_id AND c.dimension = p.dimension
  AND c.value IS NOT DISTINCT FROM p.value
"""

INTERVENTION_RETENTION_EFFECT_SQL = """
WITH base AS (
  SELECT s.student_id, s.classification, r.score_calculation_date AS scored_at,
    round(r.overall_risk_score * 1000) AS baseline,
    (s.student_id IN (SELECT student_id FROM enrollments WHERE term_id = 20))::INT AS retained
  FROM students s JOIN risk_scores r USING (student_id)
  WHERE r.term_id = 16 AND s.enrollment_status IS DISTINCT FROM 'Graduated'
  QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY score_calculation_date, risk_score_id) = 1),
help AS (
  SELECT DISTINCT b.*, t.type_name, t.category
  FROM base b JOIN interventions i USING (student_id) LEFT JOIN intervention_types t USING (intervention_type_id)
  WHERE i.status = 'Completed' AND i.completed_date > b.scored_at AND i.completed_date < TIMESTAMP '2023-12-14'),
controls AS (
  SELECT h.student_id, c.retained, abs(h.baseline - c.baseline) AS distance
  FROM (SELECT DISTINCT student_id, classification, baseline FROM help) h
  JOIN base c ON c.classification IS NOT DISTINCT FROM h.classification
  WHERE c.student_id NOT IN (SELECT student_id FROM help)
  QUALIFY rank() OVER (PARTITION BY h.student_id ORDER BY distance) = 1),
shares AS (SELECT student_id, avg(retained) AS share, min(distance) AS distance FROM controls GROUP BY ALL)
SELECT type_name, category, count(*) AS helped, count(share) AS matched,
  avg(retained) FILTER (share IS NOT NULL) AS helped_rate, avg(share) AS control_rate, avg(distance) AS mean_distance
FROM help LEFT JOIN shares USING (student_id) GROUP BY ALL
"""

# Each minute count comes from the merged stretches of a student's sessions.
WEEKLY_ENGAGEMENT_SQL = """
WITH weeks AS (
  SELECT n::INT AS week, TIMESTAMP '2024-08-12' + INTERVAL (7 * (n - 1)) DAY AS first,
    least(TIMESTAMP '2024-08-12' + INTERVAL (7 * n) DAY, TIMESTAMP '2024-11-15') AS next
  FROM range(1, 15) r(n)),
enrolled AS (SELECT enrollment_id, student_id FROM enrollments WHERE term_id = 20),
parts AS (
  SELECT DISTINCT student_id, week, greatest(login_timestamp, first) AS a, least(logout_timestamp, next) AS b
  FROM logins JOIN weeks ON login_timestamp < next AND logout_timestamp > first
  WHERE logout_timestamp > login_timestamp),
marked AS (
  SELECT *, coalesce(a > max(b) OVER (PARTITION BY student_id, week ORDER BY a, b
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS fresh FROM parts),
islands AS (
  SELECT *, sum(fresh::INT) OVER (PARTITION BY student_id, week ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS island
  FROM marked),
stretches AS (SELECT student_id, week, epoch(max(b)) - epoch(min(a)) AS seconds FROM islands
  GROUP BY student_id, week, island),
online AS (SELECT student_id, week, sum(seconds) / 60 AS minutes FROM stretches GROUP BY ALL),
held AS (
  SELECT student_id, week, count(*) AS classes, count(*) FILTER (status = 'Present') AS attended
  FROM (SELECT DISTINCT * FROM attendance) JOIN enrolled USING (enrollment_id)
  JOIN weeks ON class_date >= first AND class_date < next GROUP BY ALL)
SELECT s.student_id, w.week, coalesce(minutes, 0) AS online_minutes,
  avg(coalesce(minutes, 0)) OVER (PARTITION BY s.student_id ORDER BY w.week
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS usual_minutes,
  coalesce(classes, 0) AS classes, coalesce(attended, 0) AS attended
FROM students s CROSS JOIN weeks w LEFT JOIN online o ON o.student_id = s.student_id AND o.week = w.week
LEFT JOIN held h ON h.student_id = s.student_id AND h.week = w.week
WHERE s.student_id IN (SELECT student_id FROM enrolled)
"""
