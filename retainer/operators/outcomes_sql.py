"""What the outcome reports return, stated in DuckDB SQL over the source tables."""

INTERVENTION_IMPACT_SQL = """
WITH done AS (
  SELECT i.*, t.type_name, t.category,
    (SELECT arg_max(r.overall_risk_score, (r.score_calculation_date, r.risk_score_id)) FROM risk_scores r
     WHERE r.student_id = i.student_id AND r.score_calculation_date <= i.completed_date) AS before,
    (SELECT arg_min(r.overall_risk_score, (r.score_calculation_date, r.risk_score_id)) FROM risk_scores r
     WHERE r.student_id = i.student_id AND r.score_calculation_date > i.completed_date) AS after
  FROM interventions i LEFT JOIN intervention_types t USING (intervention_type_id)
  WHERE i.status = 'Completed' AND i.completed_date IS NOT NULL)
SELECT type_name, category, count(*) AS completed, count(after - before) AS measured,
  count(*) FILTER (after < before) AS improved, avg(after - before) AS mean_change
FROM done GROUP BY ALL
"""

RISK_HISTORY_CHANGES_SQL = """
WITH latest AS (
  SELECT * FROM risk_scores WHERE is_current
  QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY score_calculation_date DESC, risk_score_id DESC) = 1),
previous AS (
  SELECT r.* FROM risk_scores r JOIN latest l USING (student_id)
  WHERE r.score_calculation_date::DATE < l.score_calculation_date::DATE
  QUALIFY row_number() OVER (PARTITION BY r.student_id ORDER BY r.score_calculation_date DESC, r.risk_score_id DESC) = 1),
levels(category, level) AS (VALUES ('Low', 1), ('Medium', 2), ('High', 3), ('Critical', 4))
SELECT l.student_id, p.score_calculation_date::DATE AS previous_date, p.risk_category AS previous_category,
  l.score_calculation_date::DATE AS latest_date, l.risk_category AS latest_category,
  CASE WHEN a.level > b.level THEN 'worse' WHEN a.level < b.level THEN 'better' WHEN a.level = b.level THEN 'same' END
    AS movement,
  l.overall_risk_score - p.overall_risk_score AS score_change
FROM latest l LEFT JOIN previous p USING (student_id)
LEFT JOIN levels a ON a.category = l.risk_category LEFT JOIN levels b ON b.category = p.risk_category
"""

ADVISOR_WORKLISTS_SQL = """
WITH latest AS (
  SELECT student_id, risk_category FROM risk_scores WHERE is_current
  QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY score_calculation_date DESC, risk_score_id DESC) = 1),
lists AS (
  SELECT 'pending' AS worklist, *, scheduled_date AS due FROM interventions WHERE status IN ('Scheduled', 'In Progress')
  UNION ALL SELECT 'overdue', *, scheduled_date FROM interventions
  WHERE status = 'Scheduled' AND scheduled_date < TIMESTAMP '2024-11-15'
  UNION ALL SELECT 'follow_up', *, follow_up_date::TIMESTAMP FROM interventions
  WHERE status = 'Completed' AND follow_up_required AND follow_up_date <= DATE '2024-11-22')
SELECT advisor_id, worklist, row_number() OVER (PARTITION BY advisor_id, worklist ORDER BY
    coalesce(list_position(['Critical', 'High', 'Medium', 'Low'], priority), 9) + CASE WHEN
    priority IN ('Critical', 'High', 'Medium', 'Low') THEN 0 ELSE 9 END, due NULLS LAST, intervention_id) AS position,
  intervention_id, l.student_id, s.first_name || ' ' || s.last_name AS student_name, priority, due, r.risk_category
FROM lists l JOIN students s USING (student_id) LEFT JOIN latest r USING (student_id)
"""

ADVISOR_INTERVENTION_REPORT_SQL = """
WITH parts AS (
  SELECT i.*, 'type' AS breakdown, type_name AS value FROM interventions i
  LEFT JOIN intervention_types USING (intervention_type_id)
  UNION ALL SELECT *, 'priority', priority FROM interventions
  UNION ALL SELECT *, 'month', strftime(created_at, '%Y-%m') FROM interventions
  WHERE created_at >= TIMESTAMP '2024-05-15')
SELECT advisor_id, breakdown, value, count(*) AS interventions,
  count(*) FILTER (status = 'Completed') AS completed, avg(success_rating) AS avg_rating
FROM parts GROUP BY ALL
"""

COURSE_OUTCOMES_SQL = """
WITH graded AS (
  SELECT enrollment_id, min(grade_percentage) AS lowest FROM grades GROUP BY enrollment_id),
counts AS (
  SELECT course_id, count(e.enrollment_id) AS enrollments, count(*) FILTER (status = 'Withdrawn') AS withdrawn,
    count(lowest) AS graded, count(*) FILTER (lowest < 60) AS failing
  FROM courses LEFT JOIN enrollments e USING (course_id) LEFT JOIN graded USING (enrollment_id) GROUP BY course_id)
SELECT course_id, course_code, course_name, enrollments, withdrawn, graded, failing,
  withdrawn / nullif(enrollments, 0) AS withdrawal_rate, failing / nullif(graded, 0) AS failure_rate
FROM courses JOIN counts USING (course_id)
"""

INTERVENTION_CATALOG_SQL = """
SELECT row_number() OVER (ORDER BY category, type_name, intervention_type_id) AS position, intervention_type_id,
  category, type_name, description, default_priority, estimated_duration_minutes
FROM intervention_types WHERE is_active
"""

FILTERED_STUDENT_ROSTER_SQL = """
SELECT row_number() OVER (ORDER BY last_name, first_name, student_id) AS position, student_id, banner_id, first_name,
  last_name, email, classification, first_generation_student
FROM students WHERE enrollment_status = 'Active' AND classification = 'Freshman' AND first_generation_student
"""
