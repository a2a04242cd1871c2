"""SQL restatements of the per-student feature queries (DuckDB dialect).

Each constant states, over the source tables registered as views, what the
matching Spark job returns; the tests compare the two. Weights are cast to
DOUBLE so that sums follow the same double arithmetic as the jobs.
"""

# Shared building blocks: the source tables with whole-row repeats removed.
_DISTINCT = """
g AS (SELECT DISTINCT * FROM grades),
e AS (SELECT DISTINCT * FROM enrollments),
a AS (SELECT DISTINCT * FROM attendance),
l AS (SELECT DISTINCT * FROM logins),
p AS (SELECT DISTINCT * FROM payments WHERE term_id = 20),
c AS (SELECT DISTINCT * FROM counseling)
"""

_FEATURE_PARTS = """
ge AS (SELECT g.*, e.student_id, e.term_id FROM g JOIN e ON g.enrollment_id = e.enrollment_id),
gcur AS (
  SELECT student_id, avg(grade_percentage) / 25 AS gpa, count(*) AS n_rows,
         count(grade_percentage) AS n_pct, avg(grade_percentage) AS mean_pct,
         avg(CASE WHEN is_on_time THEN 1.0 WHEN NOT is_on_time THEN 0.0 END) AS on_time,
         count(*) FILTER (WHERE grade_percentage < 60) AS fails,
         count(DISTINCT enrollment_id) FILTER (WHERE grade_percentage < 60) AS failing_courses,
         avg(grade_percentage) FILTER (WHERE assignment_type = 'Midterm') AS mid
  FROM ge WHERE term_id = 20 GROUP BY student_id),
gprev AS (SELECT student_id, avg(grade_percentage) / 25 AS gpa FROM ge WHERE term_id = 19
          GROUP BY student_id),
att AS (
  SELECT e.student_id, count(*) FILTER (WHERE a.status = 'Present') AS present, count(*) AS n
  FROM a JOIN e ON a.enrollment_id = e.enrollment_id WHERE e.term_id = 20 GROUP BY e.student_id),
lg AS (
  SELECT l.student_id, count(*) AS n, avg(session_duration_minutes) AS dur,
         max(login_timestamp) AS last
  FROM l WHERE l.enrollment_id IN (SELECT enrollment_id FROM e WHERE term_id = 20)
  GROUP BY l.student_id),
pay AS (
  SELECT student_id, sum(balance)::DOUBLE AS bal, sum(financial_aid_amount)::DOUBLE AS aid,
         sum(amount_owed)::DOUBLE AS owed, sum(amount_paid)::DOUBLE AS paid,
         max(CASE WHEN has_hold THEN 1 ELSE 0 END) AS hold
  FROM p GROUP BY student_id),
cou AS (
  SELECT student_id, count(*) AS n, max(CASE WHEN crisis_flag THEN 1 ELSE 0 END) AS crisis,
         max(severity_level) AS sev, count(DISTINCT concern_type) AS concerns
  FROM c GROUP BY student_id),
enr AS (
  SELECT student_id, count(*) FILTER (WHERE term_id = 20) AS num_courses,
         count(*) FILTER (WHERE term_id = 20 AND status = 'Active') AS active,
         count(*) FILTER (WHERE term_id = 20 AND status = 'Completed') AS completed,
         count(*) FILTER (WHERE term_id < 20 AND status = 'Withdrawn') AS prior_withdrawals,
         count(*) FILTER (WHERE term_id = 20 AND status = 'Withdrawn') AS current_withdrawals,
         count(*) FILTER (WHERE status = 'Withdrawn') AS all_withdrawals
  FROM e GROUP BY student_id),
base AS (
  SELECT s.student_id,
    CASE WHEN s.gender = 'M' THEN 1 ELSE 0 END AS gender_m,
    CASE WHEN s.gender = 'F' THEN 1 ELSE 0 END AS gender_f,
    CASE WHEN s.classification = 'Freshman' THEN 1 ELSE 0 END AS classification_freshman,
    CASE WHEN s.classification = 'Sophomore' THEN 1 ELSE 0 END AS classification_sophomore,
    CASE WHEN s.classification = 'Junior' THEN 1 ELSE 0 END AS classification_junior,
    CASE WHEN s.classification = 'Senior' THEN 1 ELSE 0 END AS classification_senior,
    CASE WHEN s.first_generation_student THEN 1 ELSE 0 END AS first_generation_student,
    CASE WHEN s.international_student THEN 1 ELSE 0 END AS international_student,
    s.high_school_gpa,
    coalesce(enr.num_courses, 0) AS num_courses,
    coalesce(enr.active, 0) AS enrollment_active,
    coalesce(enr.completed, 0) AS enrollment_completed,
    coalesce(enr.prior_withdrawals, 0) AS total_withdrawals,
    coalesce(gcur.gpa, 0.0) AS current_gpa,
    (coalesce(gcur.gpa, 0.0) - coalesce(gprev.gpa, gcur.gpa, 0.0))
      / (coalesce(gprev.gpa, gcur.gpa, 0.0) + 0.01) AS gpa_trend,
    coalesce(gcur.n_rows, 0) AS num_assignments,
    coalesce(gcur.on_time, 1.0) AS on_time_submission_rate,
    coalesce(gcur.fails, 0) AS num_failures,
    coalesce(gcur.mid, 70.0) AS midterm_avg,
    coalesce(att.present::DOUBLE / att.n, 0.0) AS attendance_rate,
    coalesce(lg.n, 0) AS total_logins,
    coalesce(lg.n, 0) / 15.0 AS logins_per_week,
    coalesce(lg.dur, 0.0) AS avg_session_duration,
    coalesce(CAST(trunc((epoch(TIMESTAMP '2024-11-15 00:00:00') - epoch(lg.last)) / 86400)
                  AS BIGINT), 999) AS days_since_last_login,
    coalesce(pay.bal, 0.0) AS balance,
    coalesce(pay.aid, 0.0) AS financial_aid_amount,
    coalesce(pay.owed, 0.0) AS amount_owed,
    coalesce(pay.paid, 0.0) AS amount_paid,
    coalesce(pay.hold, 0) AS has_hold,
    coalesce(least(greatest(pay.paid / (pay.owed + 1), 0.0), 1.0), 0.0) AS payment_rate,
    coalesce(cou.n, 0) AS num_counseling_visits,
    coalesce(cou.crisis, 0) AS has_crisis_flag,
    coalesce(cou.sev, 0) AS max_severity_level,
    coalesce(cou.concerns, 0) AS num_concern_types,
    CASE WHEN coalesce(enr.current_withdrawals, 0) > 0
           OR (coalesce(gcur.n_pct, 0) > 0 AND coalesce(att.n, 0) > 0
               AND gcur.mean_pct / 25 < 2 AND att.present::DOUBLE / att.n < 0.5)
           OR coalesce(enr.all_withdrawals, 0) >= 2
           OR coalesce(gcur.failing_courses, 0) >= 2 THEN 1 ELSE 0 END AS dropout_label
  FROM students s
  LEFT JOIN enr USING (student_id) LEFT JOIN gcur USING (student_id)
  LEFT JOIN gprev USING (student_id) LEFT JOIN att USING (student_id)
  LEFT JOIN lg USING (student_id) LEFT JOIN pay USING (student_id) LEFT JOIN cou USING (student_id)),
ruled AS (
  SELECT *,
    CASE WHEN current_gpa < 2 THEN 1 ELSE 0 END AS rule1_gpa_below_2,
    CASE WHEN attendance_rate < 0.8 THEN 1 ELSE 0 END AS rule2_attendance_below_80,
    CASE WHEN attendance_rate < 0.5 THEN 1 ELSE 0 END AS rule3_attendance_below_50,
    CASE WHEN logins_per_week < 2 THEN 1 ELSE 0 END AS rule4_low_lms_usage,
    CASE WHEN balance > 5000 THEN 1 ELSE 0 END AS rule5_high_balance,
    CASE WHEN num_failures >= 2 THEN 1 ELSE 0 END AS rule6_two_plus_failures,
    CASE WHEN on_time_submission_rate < 0.5 THEN 1 ELSE 0 END AS rule7_late_assignments,
    CASE WHEN midterm_avg < 70 THEN 1 ELSE 0 END AS rule8_midterm_below_70,
    CASE WHEN max_severity_level >= 4 THEN 1 ELSE 0 END AS rule9_high_severity,
    CASE WHEN current_gpa < 2 AND financial_aid_amount > 0 THEN 1 ELSE 0 END AS rule10_sap_risk,
    CASE WHEN first_generation_student = 1 THEN 1 ELSE 0 END AS rule12_first_gen,
    CASE WHEN international_student = 1 AND attendance_rate < 0.5 THEN 1 ELSE 0 END
      AS rule13_international_low_attendance,
    CASE WHEN total_withdrawals >= 2 THEN 1 ELSE 0 END AS rule14_multiple_withdrawals,
    0.5::DOUBLE * (CASE WHEN current_gpa < 2 THEN 1.0 ELSE 0.0 END)
      + 0.3::DOUBLE * (CASE WHEN gpa_trend < -0.2 THEN 1.0 ELSE 0.0 END)
      + 0.2::DOUBLE * (CASE WHEN num_failures > 0 THEN 1.0 ELSE 0.0 END) AS computed_academic_risk,
    0.4::DOUBLE * (CASE WHEN attendance_rate < 0.5 THEN 1.0 ELSE 0.0 END)
      + 0.3::DOUBLE * (CASE WHEN total_logins < 10 THEN 1.0 ELSE 0.0 END)
      + 0.3::DOUBLE * (CASE WHEN days_since_last_login > 14 THEN 1.0 ELSE 0.0 END)
      AS computed_engagement_risk,
    0.5::DOUBLE * (CASE WHEN has_hold = 1 THEN 1.0 ELSE 0.0 END)
      + 0.3::DOUBLE * (CASE WHEN balance > 5000 THEN 1.0 ELSE 0.0 END)
      + 0.2::DOUBLE * (CASE WHEN payment_rate < 0.5 AND amount_owed > 0 THEN 1.0 ELSE 0.0 END)
      AS computed_financial_risk,
    0.5::DOUBLE * (CASE WHEN has_crisis_flag = 1 THEN 1.0 ELSE 0.0 END)
      + 0.3::DOUBLE * (CASE WHEN max_severity_level >= 3 THEN 1.0 ELSE 0.0 END)
      + 0.2::DOUBLE * (CASE WHEN num_counseling_visits > 5 THEN 1.0 ELSE 0.0 END)
      AS computed_wellness_risk
  FROM base),
scored AS (
  SELECT *,
    0.4::DOUBLE * computed_academic_risk + 0.3::DOUBLE * computed_engagement_risk
      + 0.2::DOUBLE * computed_financial_risk + 0.1::DOUBLE * computed_wellness_risk
      AS computed_overall_risk
  FROM ruled),
features AS (
  SELECT *,
    CASE WHEN computed_overall_risk > 0.70 THEN 1 ELSE 0 END AS rule11_high_risk_score,
    rule1_gpa_below_2 + rule2_attendance_below_80 + rule3_attendance_below_50
      + rule4_low_lms_usage + rule5_high_balance + rule6_two_plus_failures
      + rule7_late_assignments + rule8_midterm_below_70 + rule9_high_severity + rule10_sap_risk
      + rule14_multiple_withdrawals
      + (CASE WHEN computed_overall_risk > 0.70 THEN 1 ELSE 0 END) AS total_rules_triggered,
    current_gpa * attendance_rate AS academic_engagement_interaction,
    balance / 1000 * (4 - current_gpa) AS financial_academic_interaction,
    0.5::DOUBLE * (CASE WHEN gpa_trend < -0.1 THEN 1.0 ELSE 0.0 END)
      + 0.3::DOUBLE * (CASE WHEN current_gpa < 2.5 THEN 1.0 ELSE 0.0 END)
      + 0.2::DOUBLE * (CASE WHEN attendance_rate < 0.6 THEN 1.0 ELSE 0.0 END)
      AS path1_academic_disengagement,
    CASE WHEN gpa_trend < -0.1 AND attendance_rate < 0.6 THEN 1 ELSE 0 END
      AS path1_academic_disengagement_flag,
    0.4::DOUBLE * (CASE WHEN balance > 3000 THEN 1.0 ELSE 0.0 END)
      + 0.3::DOUBLE * (CASE WHEN has_hold = 1 THEN 1.0 ELSE 0.0 END)
      + 0.3::DOUBLE * (CASE WHEN current_gpa < 2.5 THEN 1.0 ELSE 0.0 END)
      AS path2_financial_academic,
    CASE WHEN (balance > 3000 OR has_hold = 1) AND current_gpa < 2.5 THEN 1 ELSE 0 END
      AS path2_financial_academic_flag,
    0.4::DOUBLE * (CASE WHEN has_crisis_flag = 1 THEN 1.0 ELSE 0.0 END)
      + 0.3::DOUBLE * (CASE WHEN max_severity_level >= 3 THEN 1.0 ELSE 0.0 END)
      + 0.2::DOUBLE * (CASE WHEN num_counseling_visits > 3 THEN 1.0 ELSE 0.0 END)
      + 0.1::DOUBLE * (CASE WHEN current_gpa < 2 OR attendance_rate < 0.5 THEN 1.0 ELSE 0.0 END)
      AS path3_mental_health_cascade,
    CASE WHEN (has_crisis_flag = 1 OR max_severity_level >= 3)
          AND (current_gpa < 2 OR attendance_rate < 0.5) THEN 1 ELSE 0 END
      AS path3_mental_health_cascade_flag,
    0.5::DOUBLE * (CASE WHEN total_withdrawals > 0 THEN 1.0 ELSE 0.0 END)
      + 0.3::DOUBLE * (CASE WHEN balance > 2000 THEN 1.0 ELSE 0.0 END)
      + 0.2::DOUBLE * (CASE WHEN payment_rate < 0.7 THEN 1.0 ELSE 0.0 END)
      AS path4_course_mismatch_financial,
    CASE WHEN total_withdrawals > 0 AND (balance > 2000 OR has_hold = 1) THEN 1 ELSE 0 END
      AS path4_course_mismatch_financial_flag,
    0.4::DOUBLE * (CASE WHEN attendance_rate < 0.4 THEN 1.0 ELSE 0.0 END)
      + 0.3::DOUBLE * (CASE WHEN total_logins < 5 THEN 1.0 ELSE 0.0 END)
      + 0.3::DOUBLE * (CASE WHEN has_crisis_flag = 1 OR max_severity_level >= 2 THEN 1.0 ELSE 0.0 END)
      AS path5_engagement_mental_health,
    CASE WHEN (attendance_rate < 0.4 OR total_logins < 5)
          AND (has_crisis_flag = 1 OR max_severity_level >= 2) THEN 1 ELSE 0 END
      AS path5_engagement_mental_health_flag
  FROM scored),
final AS (
  SELECT *,
    CASE WHEN total_rules_triggered >= 3 THEN 1 ELSE 0 END AS rule15_multi_factor,
    0.25::DOUBLE * path1_academic_disengagement + 0.20::DOUBLE * path2_financial_academic
      + 0.15::DOUBLE * path3_mental_health_cascade + 0.10::DOUBLE * path4_course_mismatch_financial
      + 0.05::DOUBLE * path5_engagement_mental_health AS pathway_risk_score,
    path1_academic_disengagement_flag + path2_financial_academic_flag
      + path3_mental_health_cascade_flag + path4_course_mismatch_financial_flag
      + path5_engagement_mental_health_flag AS num_pathways_triggered
  FROM features)
"""

FEATURES_CTE = "WITH " + _DISTINCT.strip() + ",\n" + _FEATURE_PARTS.strip() + "\n"

DEMOGRAPHIC_FEATURES_SQL = FEATURES_CTE + """
SELECT student_id, gender_m, gender_f, classification_freshman, classification_sophomore,
       classification_junior, classification_senior, first_generation_student,
       international_student, high_school_gpa FROM final"""

COURSE_LOAD_FEATURES_SQL = FEATURES_CTE + """
SELECT student_id, num_courses, enrollment_active, enrollment_completed, total_withdrawals
FROM final"""

GRADE_FEATURES_SQL = FEATURES_CTE + """
SELECT student_id, current_gpa, gpa_trend, num_assignments, on_time_submission_rate, num_failures,
       midterm_avg FROM final"""

ATTENDANCE_FEATURES_SQL = FEATURES_CTE + "SELECT student_id, attendance_rate FROM final"

LOGIN_FEATURES_SQL = FEATURES_CTE + """
SELECT student_id, total_logins, logins_per_week, avg_session_duration, days_since_last_login
FROM final"""

FINANCIAL_FEATURES_SQL = FEATURES_CTE + """
SELECT student_id, balance, financial_aid_amount, amount_owed, amount_paid, has_hold, payment_rate
FROM final"""

WELLNESS_FEATURES_SQL = FEATURES_CTE + """
SELECT student_id, num_counseling_visits, has_crisis_flag, max_severity_level, num_concern_types
FROM final"""

INTERACTION_FEATURES_SQL = FEATURES_CTE + """
SELECT student_id, academic_engagement_interaction, financial_academic_interaction FROM final"""

RULE_FLAGS_SQL = FEATURES_CTE + """
SELECT student_id, rule1_gpa_below_2, rule2_attendance_below_80, rule3_attendance_below_50,
       rule4_low_lms_usage, rule5_high_balance, rule6_two_plus_failures, rule7_late_assignments,
       rule8_midterm_below_70, rule9_high_severity, rule10_sap_risk, rule12_first_gen,
       rule13_international_low_attendance, rule14_multiple_withdrawals FROM final"""

COMPOSITE_RISK_SQL = FEATURES_CTE + """
SELECT student_id, computed_academic_risk, computed_engagement_risk, computed_financial_risk,
       computed_wellness_risk, computed_overall_risk, rule11_high_risk_score,
       total_rules_triggered, rule15_multi_factor FROM final"""

DROPOUT_PATHWAYS_SQL = FEATURES_CTE + """
SELECT student_id, path1_academic_disengagement, path1_academic_disengagement_flag,
       path2_financial_academic, path2_financial_academic_flag, path3_mental_health_cascade,
       path3_mental_health_cascade_flag, path4_course_mismatch_financial,
       path4_course_mismatch_financial_flag, path5_engagement_mental_health,
       path5_engagement_mental_health_flag, pathway_risk_score, num_pathways_triggered
FROM final"""

DROPOUT_LABEL_SQL = FEATURES_CTE + "SELECT student_id, dropout_label FROM final"

LABEL_BALANCE_SQL = FEATURES_CTE + """
SELECT dropout_label, count(*) AS students, count(*) / (SELECT count(*) FROM final) AS share,
  (SELECT count(*) FILTER (WHERE dropout_label = 0) FROM final)::DOUBLE
    / nullif((SELECT count(*) FILTER (WHERE dropout_label = 1) FROM final), 0)
    AS retained_to_dropout
FROM final GROUP BY dropout_label"""

STUDENT_GPA_SQL = """
WITH ge AS (SELECT g.grade_percentage, e.student_id
            FROM (SELECT DISTINCT * FROM grades) g
            JOIN (SELECT DISTINCT * FROM enrollments) e ON g.enrollment_id = e.enrollment_id),
x AS (SELECT student_id, avg(grade_percentage) / 25 AS gpa FROM ge GROUP BY student_id)
SELECT s.student_id, round(coalesce(x.gpa, 0.0), 2) AS gpa
FROM students s LEFT JOIN x USING (student_id)"""

_RECOMMENDATIONS = """
  list_filter([
    CASE WHEN computed_overall_risk >= 0.35 THEN 'URGENT: Assign case manager' END,
    CASE WHEN computed_overall_risk >= 0.35 THEN 'Schedule immediate advisor meeting' END,
    CASE WHEN rule1_gpa_below_2 = 1 THEN 'Mandatory tutoring program' END,
    CASE WHEN rule2_attendance_below_80 = 1 THEN 'Contact student about attendance' END,
    CASE WHEN rule5_high_balance = 1 THEN 'Financial aid consultation' END,
    CASE WHEN rule9_high_severity = 1 THEN 'Mental health support services' END], lambda x: x IS NOT NULL)
"""

INTERVENTION_RECOMMENDATIONS_SQL = FEATURES_CTE + f"""
SELECT student_id,
  CASE WHEN len({_RECOMMENDATIONS}) > 0 THEN {_RECOMMENDATIONS}
       ELSE ['Continue monitoring'] END AS recommendations
FROM final"""

THRESHOLD_METRICS_SQL = FEATURES_CTE + """,
cm AS (
  SELECT count(*) FILTER (WHERE computed_overall_risk >= 0.35 AND dropout_label = 1) AS tp,
         count(*) FILTER (WHERE computed_overall_risk >= 0.35 AND dropout_label = 0) AS fp,
         count(*) FILTER (WHERE computed_overall_risk < 0.35 AND dropout_label = 1) AS fn,
         count(*) FILTER (WHERE computed_overall_risk < 0.35 AND dropout_label = 0) AS tn
  FROM final),
r AS (
  SELECT *, coalesce((tp + tn)::DOUBLE / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
         coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
         coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall,
         coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0) AS specificity,
         coalesce(tn::DOUBLE / nullif(tn + fn, 0), 0) AS npv,
         coalesce(fp::DOUBLE / nullif(fp + tn, 0), 0) AS fpr,
         coalesce(fn::DOUBLE / nullif(fn + tp, 0), 0) AS fnr
  FROM cm)
SELECT tp, fp, fn, tn, accuracy, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
       specificity, npv, fpr, fnr
FROM r"""

ROC_AUC_SQL = FEATURES_CTE + """,
pairs AS (
  SELECT sum(CASE WHEN p.computed_overall_risk > n.computed_overall_risk THEN 1.0
                  WHEN p.computed_overall_risk = n.computed_overall_risk THEN 0.5 ELSE 0 END)
           AS wins, count(*) AS n
  FROM final p JOIN final n ON p.dropout_label = 1 AND n.dropout_label = 0)
SELECT CASE WHEN n > 0 THEN wins / n END AS auc FROM pairs"""

ROC_CURVE_SQL = FEATURES_CTE + """,
tot AS (SELECT count(*) FILTER (WHERE dropout_label = 1) AS p,
               count(*) FILTER (WHERE dropout_label = 0) AS n FROM final),
th AS (SELECT DISTINCT computed_overall_risk AS threshold FROM final)
SELECT th.threshold,
  coalesce((SELECT count(*) FROM final f WHERE f.dropout_label = 0
            AND f.computed_overall_risk >= th.threshold)::DOUBLE / nullif(tot.n, 0), 0) AS fpr,
  coalesce((SELECT count(*) FROM final f WHERE f.dropout_label = 1
            AND f.computed_overall_risk >= th.threshold)::DOUBLE / nullif(tot.p, 0), 0) AS tpr
FROM th, tot"""

PREDICTION_SUMMARY_SQL = FEATURES_CTE + """
SELECT count(*) AS total_students,
  count(*) FILTER (WHERE computed_overall_risk >= 0.35) AS high,
  count(*) FILTER (WHERE computed_overall_risk >= 0.30 AND computed_overall_risk < 0.35) AS medium,
  count(*) FILTER (WHERE computed_overall_risk < 0.30) AS low,
  100.0 * count(*) FILTER (WHERE computed_overall_risk >= 0.35) / count(*) AS high_pct,
  100.0 * count(*) FILTER (WHERE computed_overall_risk >= 0.30 AND computed_overall_risk < 0.35)
    / count(*) AS medium_pct,
  100.0 * count(*) FILTER (WHERE computed_overall_risk < 0.30) / count(*) AS low_pct,
  count(*) FILTER (WHERE computed_overall_risk >= 0.35) AS alerts,
  0.35::DOUBLE AS high_threshold, 0.30::DOUBLE AS medium_threshold, DATE '2024-11-15' AS run_date
FROM final"""

RULE_BASED_RISK_ALERTS_SQL = FEATURES_CTE + f"""
SELECT row_number() OVER (ORDER BY f.computed_overall_risk DESC, f.student_id) AS rank,
  f.student_id, s.banner_id, s.first_name || ' ' || s.last_name AS student_name, s.email,
  round(f.computed_overall_risk::DECIMAL(20, 12), 3)::DOUBLE AS risk_score,
  array_to_string(CASE WHEN len({_RECOMMENDATIONS}) > 0 THEN {_RECOMMENDATIONS}
                       ELSE ['Continue monitoring'] END, '; ') AS recommendations,
  DATE '2024-11-15' AS alert_date, 'HIGH_PRIORITY' AS alert_type
FROM final f JOIN students s USING (student_id)
WHERE f.computed_overall_risk >= 0.35"""

FEATURE_IMPORTANCE_SQL = FEATURES_CTE + """,
contrib AS (
  SELECT 'computed_academic_risk' AS feature, avg(abs(0.4::DOUBLE * computed_academic_risk)) AS importance FROM final
  UNION ALL SELECT 'computed_engagement_risk', avg(abs(0.3::DOUBLE * computed_engagement_risk)) FROM final
  UNION ALL SELECT 'computed_financial_risk', avg(abs(0.2::DOUBLE * computed_financial_risk)) FROM final
  UNION ALL SELECT 'computed_wellness_risk', avg(abs(0.1::DOUBLE * computed_wellness_risk)) FROM final)
SELECT row_number() OVER (ORDER BY importance DESC, feature) AS rank, feature, importance
FROM contrib"""

CLASSIFICATION_REPORT_SQL = FEATURES_CTE + """,
cm AS (
  SELECT count(*) FILTER (WHERE computed_overall_risk >= 0.35 AND dropout_label = 1)::DOUBLE AS tp,
         count(*) FILTER (WHERE computed_overall_risk >= 0.35 AND dropout_label = 0)::DOUBLE AS fp,
         count(*) FILTER (WHERE computed_overall_risk < 0.35 AND dropout_label = 1)::DOUBLE AS fn,
         count(*) FILTER (WHERE computed_overall_risk < 0.35 AND dropout_label = 0)::DOUBLE AS tn
  FROM final),
pr AS (
  SELECT coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
         coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
         tp + fn AS n1, tn + fp AS n0
  FROM cm),
f AS (
  SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1_1,
         coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f1_0 FROM pr)
SELECT '1' AS class_name, p1 AS precision, r1 AS recall, f1_1 AS f1, n1::BIGINT AS support FROM f
UNION ALL SELECT '0', p0, r0, f1_0, n0::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p1 + p0) / 2, (r1 + r0) / 2, (f1_1 + f1_0) / 2, (n1 + n0)::BIGINT FROM f
UNION ALL SELECT 'weighted avg', coalesce((p1 * n1 + p0 * n0) / nullif(n1 + n0, 0), 0),
  coalesce((r1 * n1 + r0 * n0) / nullif(n1 + n0, 0), 0),
  coalesce((f1_1 * n1 + f1_0 * n0) / nullif(n1 + n0, 0), 0), (n1 + n0)::BIGINT FROM f"""

COMPARE_RISK_MODELS_SQL = FEATURES_CTE + """,
long AS (
  SELECT 'composite' AS model, computed_overall_risk AS score, dropout_label AS label FROM final
  UNION ALL SELECT 'pathway', pathway_risk_score, dropout_label FROM final),
cm AS (
  SELECT model,
    count(*) FILTER (WHERE score >= 0.35 AND label = 1)::DOUBLE AS tp,
    count(*) FILTER (WHERE score >= 0.35 AND label = 0)::DOUBLE AS fp,
    count(*) FILTER (WHERE score < 0.35 AND label = 1)::DOUBLE AS fn,
    count(*) FILTER (WHERE score < 0.35 AND label = 0)::DOUBLE AS tn
  FROM long GROUP BY model),
auc AS (
  SELECT p.model, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5
                           ELSE 0 END) / count(*) AS auc
  FROM long p JOIN long n ON p.model = n.model AND p.label = 1 AND n.label = 0
  GROUP BY p.model),
m AS (
  SELECT cm.model, coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall, auc.auc
  FROM cm LEFT JOIN auc USING (model))
SELECT model, accuracy, precision, recall,
  coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, auc,
  row_number() OVER (ORDER BY auc DESC NULLS LAST, model)::INTEGER AS rank,
  row_number() OVER (ORDER BY auc DESC NULLS LAST, model) = 1 AS is_best
FROM m"""

WARNING_PROFILES_SQL = FEATURES_CTE + """,
credits AS (
  SELECT e.student_id, sum(c.credit_hours) AS attempted,
         sum(c.credit_hours) FILTER (WHERE e.status = 'Completed') AS earned
  FROM e JOIN courses c USING (course_id) WHERE e.term_id < 20 GROUP BY e.student_id),
latest AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY student_id
                                   ORDER BY score_calculation_date DESC, risk_score_id DESC) AS rn
    FROM risk_scores r WHERE is_current) WHERE rn = 1)
SELECT f.student_id, f.current_gpa AS gpa, coalesce(cr.attempted, 0) AS credits_attempted,
  coalesce(cr.earned, 0) AS credits_earned, f.attendance_rate,
  1 - f.computed_engagement_risk AS engagement_score, f.financial_aid_amount > 0 AS financial_aid,
  coalesce(s.first_generation_student, false) AS first_generation, l.risk_category AS risk_level
FROM final f JOIN students s USING (student_id) LEFT JOIN credits cr USING (student_id)
LEFT JOIN latest l USING (student_id)"""

PROFILE_RISK_SCORE_SQL = "WITH p AS (SELECT * FROM (" + WARNING_PROFILES_SQL + """)),
c AS (SELECT *, coalesce(credits_earned::DOUBLE / nullif(credits_attempted, 0), 0) AS completion
      FROM p),
s AS (
  SELECT student_id,
    0.6::DOUBLE * greatest(0, (3 - gpa) / 3) + 0.4::DOUBLE * greatest(0, 0.9 - completion) AS academic,
    0.5::DOUBLE * greatest(0, 0.9 - attendance_rate) + 0.5::DOUBLE * greatest(0, 0.8 - engagement_score)
      AS engagement,
    CASE WHEN financial_aid AND gpa < 2.5 THEN 0.7 WHEN financial_aid THEN 0.3 ELSE 0.1 END::DOUBLE
      AS financial
  FROM c)
SELECT student_id, academic, engagement, financial,
  0.5::DOUBLE * academic + 0.3::DOUBLE * engagement + 0.2::DOUBLE * financial AS overall,
  CASE WHEN 0.5::DOUBLE * academic + 0.3::DOUBLE * engagement + 0.2::DOUBLE * financial >= 0.5 THEN 'Critical'
       WHEN 0.5::DOUBLE * academic + 0.3::DOUBLE * engagement + 0.2::DOUBLE * financial >= 0.3 THEN 'High'
       WHEN 0.5::DOUBLE * academic + 0.3::DOUBLE * engagement + 0.2::DOUBLE * financial >= 0.1 THEN 'Medium'
       ELSE 'Low' END AS band
FROM s"""

ADVISOR_WEEKLY_DIGEST_SQL = FEATURES_CTE + """,
latest AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY student_id
                                   ORDER BY score_calculation_date DESC, risk_score_id DESC) AS rn
    FROM risk_scores r WHERE is_current) WHERE rn = 1),
overdue AS (
  SELECT i.* FROM interventions i JOIN students s USING (student_id)
  WHERE i.status = 'Scheduled' AND i.scheduled_date IS NOT NULL
    AND CAST(i.scheduled_date AS DATE) < DATE '2024-11-15')
SELECT a.advisor_id, a.email AS advisor_email,
  (SELECT count(*) FROM interventions i WHERE i.advisor_id = a.advisor_id
     AND i.status = 'Completed' AND i.completed_date >= TIMESTAMP '2024-11-08 00:00:00'
     AND i.completed_date < TIMESTAMP '2024-11-15 00:00:00') AS completed,
  (SELECT count(*) FROM interventions i WHERE i.advisor_id = a.advisor_id
     AND i.status = 'Scheduled' AND i.created_at >= TIMESTAMP '2024-11-08 00:00:00'
     AND i.created_at < TIMESTAMP '2024-11-15 00:00:00') AS scheduled,
  (SELECT count(*) FROM overdue o WHERE o.advisor_id = a.advisor_id) AS overdue,
  (SELECT count(*) FROM students s JOIN latest l USING (student_id)
     WHERE s.primary_advisor_id = a.advisor_id AND l.risk_category IN ('High', 'Critical'))
     AS high_risk_students,
  (SELECT count(*) FROM students s JOIN latest l USING (student_id)
     WHERE s.primary_advisor_id = a.advisor_id AND l.risk_category = 'Medium')
     AS medium_risk_students,
  (SELECT count(*) FROM students s JOIN final f USING (student_id)
     WHERE s.primary_advisor_id = a.advisor_id AND f.computed_overall_risk >= 0.35) AS new_alerts
FROM advisors a"""

NEXT_OUTBOX_BATCH_SQL = FEATURES_CTE + """,
queue AS (
  SELECT 'high_risk_alert' AS message_kind, f.student_id AS related_id, a.email AS to_email,
         5 AS priority
  FROM final f JOIN students s USING (student_id)
  JOIN advisors a ON s.primary_advisor_id = a.advisor_id
  WHERE f.computed_overall_risk >= 0.35
  UNION ALL
  SELECT 'intervention_scheduled', i.intervention_id, s.email, 4
  FROM interventions i JOIN students s USING (student_id)
  WHERE i.status = 'Scheduled' AND i.scheduled_date >= TIMESTAMP '2024-11-15 00:00:00'
  UNION ALL
  SELECT 'reminder', i.intervention_id, a.email, 4
  FROM interventions i JOIN advisors a USING (advisor_id)
  WHERE i.status = 'Scheduled' AND i.scheduled_date >= TIMESTAMP '2024-11-15 00:00:00'
    AND CAST(i.scheduled_date AS DATE) = DATE '2024-11-16')
SELECT row_number() OVER (ORDER BY priority DESC, message_kind, related_id)::INTEGER AS position,
       message_kind, related_id, to_email, priority
FROM queue ORDER BY priority DESC, message_kind, related_id LIMIT 10"""

WARNING_SUMMARY_SQL = "WITH p AS (SELECT * FROM (" + WARNING_PROFILES_SQL + """)),
c AS (SELECT *, coalesce(credits_earned::DOUBLE / nullif(credits_attempted, 0), 0) AS completion
      FROM p),
w AS (
  SELECT student_id, 1 AS pos,
         CASE WHEN gpa < 2 THEN 'Academic Probation' WHEN gpa < 2.5 THEN 'Low GPA'
              WHEN gpa < 3 THEN 'GPA Watch' END AS warning_type,
         CASE WHEN gpa < 2 THEN 'Critical' WHEN gpa < 2.5 THEN 'High'
              WHEN gpa < 3 THEN 'Medium' END AS severity FROM c
  UNION ALL SELECT student_id, 2,
         CASE WHEN completion < 0.67 THEN 'High Credit Deficit'
              WHEN completion < 0.80 THEN 'Credit Progress' END,
         CASE WHEN completion < 0.67 THEN 'Critical' WHEN completion < 0.80 THEN 'Medium' END
  FROM c
  UNION ALL SELECT student_id, 3,
         CASE WHEN attendance_rate < 0.70 THEN 'Severe Attendance'
              WHEN attendance_rate < 0.80 THEN 'Attendance Warning' END,
         CASE WHEN attendance_rate < 0.70 THEN 'Critical' WHEN attendance_rate < 0.80 THEN 'High' END
  FROM c
  UNION ALL SELECT student_id, 4,
         CASE WHEN engagement_score < 0.40 THEN 'Very Low Engagement'
              WHEN engagement_score < 0.60 THEN 'Low Engagement' END,
         CASE WHEN engagement_score < 0.40 THEN 'Critical' WHEN engagement_score < 0.60 THEN 'High' END
  FROM c
  UNION ALL SELECT student_id, 5,
         CASE WHEN financial_aid AND gpa < 2.5 THEN 'Financial Aid Risk' END,
         CASE WHEN financial_aid AND gpa < 2.5 THEN 'High' END FROM c),
w1 AS (SELECT * FROM w WHERE warning_type IS NOT NULL),
w2 AS (
  SELECT * FROM w1
  UNION ALL SELECT c.student_id, 6, 'First-Gen Support Needed', 'Medium' FROM c
  WHERE c.first_generation AND c.student_id IN (SELECT student_id FROM w1)),
per AS (SELECT student_id, count(*) AS n FROM w2 GROUP BY student_id)
SELECT 'risk_level' AS group_kind, p.risk_level AS group_value, count(*) AS students,
       coalesce(sum(per.n), 0)::BIGINT AS warnings,
       coalesce(sum(per.n), 0)::DOUBLE / count(*) AS mean_warnings
FROM p LEFT JOIN per USING (student_id) GROUP BY p.risk_level
UNION ALL
SELECT 'warning_type', warning_type, count(DISTINCT student_id), count(*), NULL::DOUBLE
FROM w2 GROUP BY warning_type
UNION ALL
SELECT 'severity', severity, count(DISTINCT student_id), count(*), NULL::DOUBLE
FROM w2 GROUP BY severity"""
