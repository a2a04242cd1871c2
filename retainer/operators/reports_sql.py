"""SQL restatements of the lookup, worklist, cohort and quality jobs (DuckDB dialect)."""

# Newest current score per student: latest calculation date, then highest id.
_LATEST = """
latest AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY student_id
                                   ORDER BY score_calculation_date DESC, risk_score_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM risk_scores) r WHERE is_current) WHERE rn = 1)
"""

_GPA = """
gpa AS (
  SELECT s.student_id, round(coalesce(x.g, 0.0), 2) AS gpa, x.g AS gpa_raw, x.g IS NOT NULL AS has_grades
  FROM students s LEFT JOIN (
    SELECT e.student_id, avg(g.grade_percentage) / 25 AS g
    FROM (SELECT DISTINCT * FROM grades) g JOIN enrollments e USING (enrollment_id)
    GROUP BY e.student_id) x USING (student_id))
"""

ACTIVE_STUDENT_ROSTER_SQL = """
SELECT row_number() OVER (ORDER BY last_name, first_name, student_id)::INTEGER AS position,
       student_id, banner_id, first_name, last_name, email, classification
FROM students WHERE enrollment_status = 'Active'"""

CRISIS_STUDENT_RECORDS_SQL = """
SELECT student_id, banner_id, first_name, last_name, email, primary_advisor_id FROM students
WHERE student_id IN (SELECT student_id FROM counseling WHERE crisis_flag)"""

CURRENT_TERM_SQL = """
SELECT term_id, term_code, term_name, start_date, end_date FROM terms
WHERE is_current_term ORDER BY term_id LIMIT 1"""

CURRENT_RISK_SCORES_SQL = """
SELECT DISTINCT risk_score_id, student_id, term_id, score_calculation_date, overall_risk_score,
       risk_category, model_version
FROM risk_scores WHERE is_current"""

LATEST_RISK_SCORE_SQL = "WITH " + _LATEST + """
SELECT risk_score_id, student_id, term_id, score_calculation_date, overall_risk_score,
       risk_category, model_version FROM latest"""

RISK_SCORE_HISTORY_SQL = """
SELECT risk_score_id, student_id, term_id, score_calculation_date, overall_risk_score,
       risk_category, model_version, is_current,
       row_number() OVER (PARTITION BY student_id
                          ORDER BY score_calculation_date DESC, risk_score_id DESC)::INTEGER AS version_rank
FROM (SELECT DISTINCT * FROM risk_scores)"""

ENROLLMENT_DETAILS_SQL = """
SELECT e.enrollment_id, e.student_id, e.course_id, e.term_id, e.status, c.course_code,
       c.course_name, c.credit_hours, t.term_name, t.year
FROM enrollments e JOIN courses c USING (course_id) JOIN terms t USING (term_id)"""

GRADE_DETAILS_SQL = """
SELECT g.grade_event_id, g.enrollment_id, e.student_id, e.term_id, g.assignment_type,
       g.grade_percentage, g.submission_date, g.is_on_time
FROM (SELECT DISTINCT * FROM grades) g JOIN enrollments e USING (enrollment_id)"""

ATTENDANCE_DETAILS_SQL = """
SELECT a.attendance_id, a.enrollment_id, e.student_id, e.term_id, a.class_date, a.status
FROM (SELECT DISTINCT * FROM attendance) a JOIN enrollments e USING (enrollment_id)"""

INTERVENTION_DETAILS_SQL = """
WITH types(intervention_type_id, type_name, category) AS (VALUES
  (1, 'Academic Check-In', 'Academic'), (2, 'Tutoring Referral', 'Academic'),
  (3, 'Financial Aid Consultation', 'Financial'), (4, 'Counseling Referral', 'Wellness'),
  (5, 'Career Counseling', 'Engagement'), (6, 'Study Skills Workshop', 'Academic'))
SELECT i.intervention_id, i.student_id, s.first_name || ' ' || s.last_name AS student_name,
       s.email AS student_email, i.advisor_id, a.first_name || ' ' || a.last_name AS advisor_name,
       a.email AS advisor_email, t.type_name, t.category, i.status, i.priority, i.scheduled_date
FROM interventions i JOIN students s USING (student_id) JOIN advisors a USING (advisor_id)
LEFT JOIN types t ON i.intervention_type_id = t.intervention_type_id"""

INTERVENTION_LIST_SQL = """
SELECT row_number() OVER (ORDER BY i.scheduled_date DESC NULLS LAST, i.intervention_id)::INTEGER AS position,
       i.intervention_id, i.student_id, s.first_name || ' ' || s.last_name AS student_name,
       i.title, i.priority, i.scheduled_date
FROM interventions i JOIN students s USING (student_id)
WHERE i.advisor_id = 501 AND i.status = 'Scheduled'"""

PENDING_INTERVENTIONS_SQL = "WITH " + _LATEST + """
SELECT row_number() OVER (ORDER BY CASE i.priority WHEN 'Critical' THEN 1 WHEN 'High' THEN 2
                                     WHEN 'Medium' THEN 3 WHEN 'Low' THEN 4 ELSE 5 END,
                                   i.scheduled_date ASC NULLS LAST, i.intervention_id)::INTEGER AS position,
       i.intervention_id, i.student_id, s.first_name || ' ' || s.last_name AS student_name,
       i.priority, i.status, i.scheduled_date, l.overall_risk_score AS risk_score,
       l.risk_category
FROM interventions i JOIN students s USING (student_id) LEFT JOIN latest l USING (student_id)
WHERE i.status IN ('Scheduled', 'In Progress')"""

OVERDUE_INTERVENTIONS_SQL = """
SELECT i.intervention_id, i.student_id, s.first_name || ' ' || s.last_name AS student_name,
       i.advisor_id, i.scheduled_date,
       (DATE '2024-11-15' - CAST(i.scheduled_date AS DATE))::INTEGER AS days_overdue
FROM interventions i JOIN students s USING (student_id)
WHERE i.status = 'Scheduled' AND i.scheduled_date IS NOT NULL
  AND CAST(i.scheduled_date AS DATE) < DATE '2024-11-15'"""

FOLLOW_UPS_DUE_SQL = """
SELECT i.intervention_id, i.student_id, s.first_name || ' ' || s.last_name AS student_name,
       i.advisor_id, i.follow_up_date
FROM interventions i JOIN students s USING (student_id)
WHERE i.status = 'Completed' AND i.follow_up_required AND i.follow_up_date IS NOT NULL
  AND i.follow_up_date <= DATE '2024-11-22'"""

INTERVENTION_STATISTICS_SQL = """
WITH i AS (SELECT * FROM interventions
           WHERE created_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-11-15 00:00:00'),
x AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE status = 'Completed') AS completed,
         count(*) FILTER (WHERE status = 'Scheduled') AS scheduled,
         count(*) FILTER (WHERE status = 'In Progress') AS in_progress,
         count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
         avg(success_rating) AS avg_rating, avg(duration_minutes) AS avg_duration,
         count(DISTINCT student_id) AS unique_students
  FROM i)
SELECT *, CASE WHEN completed > 0 AND avg_rating IS NOT NULL THEN avg_rating / 5 * 100 ELSE 0.0 END
            AS success_rate,
       CASE WHEN total > 0 THEN completed * 100.0 / total ELSE 0.0 END AS completion_rate
FROM x"""

INTERVENTIONS_BY_TYPE_SQL = """
WITH types(intervention_type_id, type_name, category) AS (VALUES
  (1, 'Academic Check-In', 'Academic'), (2, 'Tutoring Referral', 'Academic'),
  (3, 'Financial Aid Consultation', 'Financial'), (4, 'Counseling Referral', 'Wellness'),
  (5, 'Career Counseling', 'Engagement'), (6, 'Study Skills Workshop', 'Academic'))
SELECT t.type_name, t.category, count(*) AS count, avg(i.success_rating) AS avg_rating
FROM interventions i LEFT JOIN types t ON i.intervention_type_id = t.intervention_type_id
GROUP BY t.type_name, t.category"""

INTERVENTIONS_BY_PRIORITY_SQL = """
SELECT priority, count(*) AS count, count(*) FILTER (WHERE status = 'Completed') AS completed
FROM interventions GROUP BY priority"""

MONTHLY_INTERVENTION_TRENDS_SQL = """
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS count,
       count(*) FILTER (WHERE status = 'Completed') AS completed
FROM interventions WHERE created_at >= TIMESTAMP '2024-05-15 00:00:00'
GROUP BY 1"""

UNATTENDED_HIGH_RISK_STUDENTS_SQL = "WITH " + _LATEST + """
SELECT s.student_id, s.first_name || ' ' || s.last_name AS student_name, s.primary_advisor_id,
       l.risk_category, l.overall_risk_score,
       (SELECT max(completed_date) FROM interventions i
        WHERE i.student_id = s.student_id AND i.status = 'Completed') AS last_contact
FROM students s JOIN latest l USING (student_id)
WHERE l.risk_category IN ('High', 'Critical')
  AND s.student_id NOT IN (SELECT student_id FROM interventions
                           WHERE status IN ('Scheduled', 'In Progress', 'Pending'))"""

ADVISOR_CASELOAD_SQL = "WITH " + _LATEST + """
SELECT a.advisor_id,
  (SELECT count(*) FROM students s WHERE s.primary_advisor_id = a.advisor_id) AS students,
  (SELECT count(*) FROM students s JOIN latest l USING (student_id)
   WHERE s.primary_advisor_id = a.advisor_id AND l.risk_category IN ('High', 'Critical')) AS high_risk,
  (SELECT count(*) FROM interventions i WHERE i.advisor_id = a.advisor_id
   AND i.status IN ('Scheduled', 'In Progress')) AS open_interventions,
  (SELECT count(*) FROM interventions i JOIN students s USING (student_id)
   WHERE i.advisor_id = a.advisor_id AND i.status = 'Scheduled' AND i.scheduled_date IS NOT NULL
   AND CAST(i.scheduled_date AS DATE) < DATE '2024-11-15') AS overdue
FROM advisors a"""

RISK_DISTRIBUTION_SQL = "WITH " + _LATEST + """,
cats(severity_order, risk_category) AS (VALUES (1, 'Critical'), (2, 'High'), (3, 'Medium'), (4, 'Low'))
SELECT c.severity_order, c.risk_category,
  (SELECT count(*) FROM latest l WHERE l.risk_category = c.risk_category) AS students,
  coalesce((SELECT count(*) FROM latest l WHERE l.risk_category = c.risk_category)::DOUBLE
           / nullif((SELECT count(*) FROM latest), 0), 0.0) AS share
FROM cats c"""

RISK_BY_CLASSIFICATION_SQL = "WITH " + _LATEST + "," + _GPA + """
SELECT s.classification, l.risk_category, count(*) AS students, avg(g.gpa) AS mean_gpa
FROM students s JOIN latest l USING (student_id) JOIN gpa g USING (student_id)
GROUP BY s.classification, l.risk_category"""

EQUITY_GAPS_SQL = "WITH " + _LATEST + """,
pop AS (SELECT s.*, l.risk_category IN ('High', 'Critical') AS at_risk
        FROM students s JOIN latest l USING (student_id)),
d AS (
  SELECT 'first_generation_student' AS dimension, CAST(first_generation_student AS VARCHAR) AS value, at_risk FROM pop
  UNION ALL SELECT 'international_student', CAST(international_student AS VARCHAR), at_risk FROM pop
  UNION ALL SELECT 'classification', classification, at_risk FROM pop)
SELECT dimension, value, count(*) AS students, count(*) FILTER (WHERE at_risk) AS at_risk,
  count(*) FILTER (WHERE at_risk)::DOUBLE / count(*) AS rate,
  count(*) FILTER (WHERE at_risk)::DOUBLE / count(*)
    - (SELECT count(*) FILTER (WHERE at_risk)::DOUBLE / count(*) FROM pop) AS gap
FROM d GROUP BY dimension, value"""

GPA_HISTOGRAM_SQL = "WITH " + _GPA + """,
bins AS (SELECT range::INTEGER AS bin FROM range(1, 9))
SELECT b.bin, (b.bin - 1) * 0.5 AS lower, b.bin * 0.5 AS upper,
  (SELECT count(*) FROM gpa g WHERE g.has_grades
     AND least(floor(g.gpa / 0.5)::INTEGER + 1, 8) = b.bin) AS students
FROM bins b"""

RISK_SCORE_STATISTICS_SQL = "WITH " + _LATEST + """
SELECT avg(100 * overall_risk_score) AS mean_score,
       avg(100 * overall_risk_score) - 50 AS mean_minus_50,
       median(100 * overall_risk_score) AS median_score,
       stddev_samp(100 * overall_risk_score) AS stddev_score,
       100 * avg(CASE WHEN risk_category IN ('High', 'Critical') THEN 1.0 ELSE 0.0 END) AS high_share,
       count(*) FILTER (WHERE overall_risk_score >= 0.30) AS needing_intervention,
       100 * avg(academic_risk_factor) AS mean_academic,
       100 * avg(engagement_risk_factor) AS mean_engagement,
       100 * avg(financial_risk_factor) AS mean_financial,
       100 * avg(wellness_risk_factor) AS mean_wellness
FROM latest"""

COHORT_KPIS_SQL = "WITH " + _LATEST + "," + _GPA + """,
sc AS (SELECT l.* FROM latest l JOIN students s USING (student_id))
SELECT (SELECT count(*) FROM students) AS students,
       (SELECT avg(gpa) FROM gpa WHERE has_grades) AS mean_gpa,
       (SELECT count(*) FROM sc) AS scored,
       (SELECT count(*) FROM sc WHERE risk_category IN ('High', 'Critical')) AS at_risk,
       1 - (SELECT count(*) FROM sc WHERE risk_category IN ('High', 'Critical'))::DOUBLE
           / nullif((SELECT count(*) FROM sc), 0) AS retention_estimate"""

STUDENT_SUMMARY_SQL = "WITH " + _LATEST + "," + _GPA + """,
sc AS (SELECT l.* FROM latest l JOIN students s USING (student_id))
SELECT count(*) AS active_students,
       count(*) FILTER (WHERE first_generation_student) AS first_gen_active,
       count(*) FILTER (WHERE international_student) AS international_active,
       (SELECT count(*) FROM sc WHERE risk_category = 'Low') AS risk_low,
       (SELECT count(*) FROM sc WHERE risk_category = 'Medium') AS risk_medium,
       (SELECT count(*) FROM sc WHERE risk_category = 'High') AS risk_high,
       (SELECT count(*) FROM sc WHERE risk_category = 'Critical') AS risk_critical,
       coalesce((SELECT round(avg(gpa_raw), 2) FROM gpa WHERE has_grades), 0.0) AS average_gpa
FROM students WHERE enrollment_status = 'Active'"""

DEGREE_PROGRESS_SQL = """
SELECT s.student_id,
  (SELECT count(*) FROM enrollments e WHERE e.student_id = s.student_id AND e.term_id = 20
   AND e.status = 'Active') AS active_courses,
  (SELECT count(*) FROM enrollments e WHERE e.student_id = s.student_id
   AND e.status = 'Completed') AS completed_courses,
  3 * (SELECT count(*) FROM enrollments e WHERE e.student_id = s.student_id
   AND e.status = 'Completed') AS credits,
  3 * (SELECT count(*) FROM enrollments e WHERE e.student_id = s.student_id
   AND e.status = 'Completed') / 120.0 * 100 AS progress_pct
FROM students s"""

STUDENT_TRANSCRIPT_SQL = """
WITH ge AS (
  SELECT e.student_id, e.term_id, e.course_id, g.grade_percentage
  FROM (SELECT DISTINCT * FROM grades) g JOIN enrollments e USING (enrollment_id)
  WHERE g.grade_percentage IS NOT NULL),
t AS (SELECT student_id, term_id, avg(grade_percentage) / 25 AS term_gpa FROM ge
      GROUP BY student_id, term_id)
SELECT student_id, term_id, course_id, avg(grade_percentage) AS course_mean,
       NULL::DOUBLE AS term_gpa, NULL::DOUBLE AS gpa_change
FROM ge GROUP BY student_id, term_id, course_id
UNION ALL
SELECT student_id, term_id, NULL::BIGINT, NULL::DOUBLE, term_gpa,
       term_gpa - lag(term_gpa) OVER (PARTITION BY student_id ORDER BY term_id)
FROM t"""

FALL_TO_FALL_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT student_id, term_id FROM enrollments WHERE term_id IN (4, 8, 12, 16, 20))
SELECT b.term_id, count(*) AS base_students,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p n WHERE n.student_id = b.student_id
                                      AND n.term_id = b.term_id + 4)) AS retained,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p n WHERE n.student_id = b.student_id
                                      AND n.term_id = b.term_id + 4))::DOUBLE / count(*) AS rate
FROM p b WHERE b.term_id IN (4, 8, 12, 16) GROUP BY b.term_id"""

RISK_BAND_ASSIGNMENT_SQL = """
SELECT risk_score_id, student_id, term_id, overall_risk_score,
  CASE WHEN overall_risk_score >= 0.35 THEN 'High' WHEN overall_risk_score >= 0.30 THEN 'Medium' ELSE 'Low' END AS model_band,
  CASE WHEN overall_risk_score >= 0.7 THEN 'Critical' WHEN overall_risk_score >= 0.5 THEN 'High'
       WHEN overall_risk_score >= 0.3 THEN 'Medium' ELSE 'Low' END AS dashboard_band,
  CASE WHEN overall_risk_score >= 0.5 THEN 'Critical' WHEN overall_risk_score >= 0.3 THEN 'High'
       WHEN overall_risk_score >= 0.1 THEN 'Medium' ELSE 'Low' END AS profile_band,
  CASE WHEN overall_risk_score >= 0.7 THEN 'High' WHEN overall_risk_score >= 0.5 THEN 'Medium' ELSE 'Low' END AS stored_band,
  overall_risk_score >= 0.30 AS requires_intervention,
  overall_risk_score >= 0.35 AS immediate_action,
  coalesce(risk_category = CASE WHEN overall_risk_score >= 0.7 THEN 'High'
                                WHEN overall_risk_score >= 0.5 THEN 'Medium' ELSE 'Low' END, false)
    AS category_matches
FROM (SELECT DISTINCT * FROM risk_scores)"""

TABLE_ROW_COUNTS_SQL = """
SELECT table_name, row_count, row_count = 0 AS required_empty FROM (
  SELECT 'terms' AS table_name, count(*) AS row_count FROM terms
  UNION ALL SELECT 'courses', count(*) FROM courses
  UNION ALL SELECT 'advisors', count(*) FROM advisors
  UNION ALL SELECT 'students', count(*) FROM students
  UNION ALL SELECT 'enrollments', count(*) FROM enrollments
  UNION ALL SELECT 'grades', count(*) FROM grades
  UNION ALL SELECT 'attendance', count(*) FROM attendance
  UNION ALL SELECT 'logins', count(*) FROM logins
  UNION ALL SELECT 'payments', count(*) FROM payments
  UNION ALL SELECT 'counseling', count(*) FROM counseling
  UNION ALL SELECT 'risk_scores', count(*) FROM risk_scores
  UNION ALL SELECT 'interventions', count(*) FROM interventions)"""

DROP_EXACT_DUPLICATES_SQL = "SELECT DISTINCT * FROM logins"

ORPHAN_REFERENCES_SQL = """
WITH edges AS (
  SELECT 'students' AS table_name, 'primary_advisor_id' AS column_name, student_id AS row_id, primary_advisor_id AS v,
         primary_advisor_id IN (SELECT advisor_id FROM advisors) AS ok FROM students
  UNION ALL SELECT 'enrollments', 'student_id', enrollment_id, student_id, student_id IN (SELECT student_id FROM students) FROM enrollments
  UNION ALL SELECT 'enrollments', 'course_id', enrollment_id, course_id, course_id IN (SELECT course_id FROM courses) FROM enrollments
  UNION ALL SELECT 'enrollments', 'term_id', enrollment_id, term_id, term_id IN (SELECT term_id FROM terms) FROM enrollments
  UNION ALL SELECT 'grades', 'enrollment_id', grade_event_id, enrollment_id, enrollment_id IN (SELECT enrollment_id FROM enrollments) FROM grades
  UNION ALL SELECT 'attendance', 'enrollment_id', attendance_id, enrollment_id, enrollment_id IN (SELECT enrollment_id FROM enrollments) FROM attendance
  UNION ALL SELECT 'logins', 'student_id', login_id, student_id, student_id IN (SELECT student_id FROM students) FROM logins
  UNION ALL SELECT 'logins', 'enrollment_id', login_id, enrollment_id, enrollment_id IN (SELECT enrollment_id FROM enrollments) FROM logins
  UNION ALL SELECT 'payments', 'student_id', payment_id, student_id, student_id IN (SELECT student_id FROM students) FROM payments
  UNION ALL SELECT 'payments', 'term_id', payment_id, term_id, term_id IN (SELECT term_id FROM terms) FROM payments
  UNION ALL SELECT 'counseling', 'student_id', counseling_id, student_id, student_id IN (SELECT student_id FROM students) FROM counseling
  UNION ALL SELECT 'risk_scores', 'student_id', risk_score_id, student_id, student_id IN (SELECT student_id FROM students) FROM risk_scores
  UNION ALL SELECT 'risk_scores', 'term_id', risk_score_id, term_id, term_id IN (SELECT term_id FROM terms) FROM risk_scores
  UNION ALL SELECT 'interventions', 'student_id', intervention_id, student_id, student_id IN (SELECT student_id FROM students) FROM interventions
  UNION ALL SELECT 'interventions', 'advisor_id', intervention_id, advisor_id, advisor_id IN (SELECT advisor_id FROM advisors) FROM interventions
  UNION ALL SELECT 'interventions', 'intervention_type_id', intervention_id, intervention_type_id, intervention_type_id IN (1, 2, 3, 4, 5, 6) FROM interventions)
SELECT DISTINCT table_name, column_name, row_id, v AS missing_value FROM edges
WHERE v IS NOT NULL AND NOT ok"""

VALIDATE_STUDENT_EMAILS_SQL = """
WITH s AS (
  SELECT student_id, email, lower(trim(email, ' ')) AS normalized_email,
         regexp_matches(email, '^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+[.][a-zA-Z]{2,}$') AS ok,
         row_number() OVER () AS pos
  FROM students),
first_ok AS (SELECT normalized_email, min(pos) AS first_pos FROM s WHERE ok GROUP BY 1)
SELECT s.student_id, s.normalized_email,
  CASE WHEN NOT s.ok THEN 'malformed'
       WHEN s.normalized_email IN (SELECT lower(trim(email, ' ')) FROM advisors) THEN 'duplicate'
       WHEN s.pos = f.first_pos THEN 'valid' ELSE 'duplicate' END AS status
FROM s LEFT JOIN first_ok f USING (normalized_email)"""

STUDENT_PROFILE_BUNDLE_SQL = """
WITH e AS (SELECT DISTINCT * FROM enrollments),
ids AS (
  SELECT student_id, 'e' AS k, enrollment_id AS id FROM e
  UNION ALL SELECT student_id, 'r', risk_score_id FROM risk_scores
  UNION ALL SELECT student_id, 'l', login_id FROM logins
  UNION ALL SELECT student_id, 'p', payment_id FROM payments
  UNION ALL SELECT student_id, 'c', counseling_id FROM counseling
  UNION ALL SELECT e.student_id, 'g', g.grade_event_id FROM grades g JOIN e USING (enrollment_id)
  UNION ALL SELECT e.student_id, 'a', a.attendance_id FROM attendance a JOIN e USING (enrollment_id)
  UNION ALL SELECT student_id, 'i', intervention_id FROM interventions),
agg AS (SELECT student_id, k, list_sort(list_distinct(list(id))) AS ids FROM ids GROUP BY 1, 2)
SELECT s.student_id,
  coalesce((SELECT ids FROM agg WHERE agg.student_id = s.student_id AND k = 'e'), []::BIGINT[]) AS enrollment_ids,
  coalesce((SELECT ids FROM agg WHERE agg.student_id = s.student_id AND k = 'r'), []::BIGINT[]) AS risk_score_ids,
  coalesce((SELECT ids FROM agg WHERE agg.student_id = s.student_id AND k = 'l'), []::BIGINT[]) AS login_ids,
  coalesce((SELECT ids FROM agg WHERE agg.student_id = s.student_id AND k = 'p'), []::BIGINT[]) AS payment_ids,
  coalesce((SELECT ids FROM agg WHERE agg.student_id = s.student_id AND k = 'c'), []::BIGINT[]) AS counseling_ids,
  coalesce((SELECT ids FROM agg WHERE agg.student_id = s.student_id AND k = 'g'), []::BIGINT[]) AS grade_event_ids,
  coalesce((SELECT ids FROM agg WHERE agg.student_id = s.student_id AND k = 'a'), []::BIGINT[]) AS attendance_ids,
  coalesce((SELECT ids FROM agg WHERE agg.student_id = s.student_id AND k = 'i'), []::BIGINT[]) AS intervention_ids
FROM students s"""

UNREAD_NOTIFICATIONS_SQL = """
WITH n AS (
  SELECT s.user_id, i.intervention_id AS related_entity_id,
         CASE WHEN i.status = 'Scheduled' THEN i.created_at ELSE i.completed_date END AS created_at
  FROM interventions i JOIN students s USING (student_id)
  WHERE i.status IN ('Scheduled', 'Completed') AND s.user_id IS NOT NULL)
SELECT user_id, count(*) AS unread_count,
       list(related_entity_id ORDER BY created_at DESC NULLS LAST, related_entity_id DESC)[1:5]
         AS newest
FROM n GROUP BY user_id"""

STREAM_LOGIN_ACTIVITY_SQL = """
SELECT student_id, CAST(login_timestamp AS DATE) AS activity_date, count(*) AS sessions,
       coalesce(sum(session_duration_minutes), 0)::BIGINT AS minutes,
       min(login_timestamp) AS first_login, max(login_timestamp) AS last_login
FROM (SELECT DISTINCT * FROM logins) GROUP BY 1, 2"""

STREAM_FAILING_GRADE_WATCH_SQL = """
WITH f AS (
  SELECT e.student_id, g.enrollment_id
  FROM (SELECT DISTINCT * FROM grades) g JOIN enrollments e USING (enrollment_id)
  WHERE e.term_id = 20 AND g.grade_percentage < 60)
SELECT student_id, count(*) AS failures, count(DISTINCT enrollment_id) AS failing_courses,
       count(*) >= 2 AS rule6_two_plus_failures, count(DISTINCT enrollment_id) >= 2 AS label_flag
FROM f GROUP BY student_id"""

STREAM_LATEST_RISK_SCORES_SQL = "WITH " + _LATEST + """
SELECT student_id, risk_score_id, term_id, score_calculation_date, overall_risk_score,
       risk_category FROM latest"""

DAILY_ACTIVE_STUDENTS_SQL = """
SELECT CAST(login_timestamp AS DATE) AS activity_date,
       count(DISTINCT student_id)::DOUBLE AS active_students
FROM logins GROUP BY 1"""
