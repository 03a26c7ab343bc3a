"""Every job of the library by name, for the command line and for checks.

Each job is a function of (spark, snapshot folder) that runs with its
default parameters.  Jobs whose result SQL can state carry that SQL as a
``<name>.sql`` file beside their code, written for DuckDB over the same
tables; ``reference_sql`` finds it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aulaflow.operators import (activities, approx, audience, day_bitmaps, mail, membership, study_time,
                                threads, views)
from aulaflow.plans import (access, activity_reports, alignment, backfill, calendar_report,
                            change_feed, coverage, exports, follow_up, forums, mailbox, matrices, progress,
                            role_history, roster, scheduled_reports, typing_slips, weekly,
                            withdrawals)
from aulaflow.sources import audit, event_log, ledger, registrar
from aulaflow.streaming import changes, day_upsert, first_access, weekly_access

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "access_summary": access.access_summary_report,
    "access_detail": access.access_detail_report,
    "access_audit": access.access_audit_report,
    "engagement_summary": access.engagement_summary_report,
    "access_summary_cumulative": access.access_summary_cumulative_report,
    "engagement_summary_cumulative": access.engagement_summary_cumulative_report,
    "access_detail_cumulative": access.access_detail_cumulative_report,
    "course_access_overview": access.course_access_overview_report,
    "inactive_students": access.inactive_students_report,
    "weekly_access_run": weekly.weekly_access_run_default,
    "stream_weekly_access": weekly_access.stream_weekly_access_run,
    "access_day_upsert": day_upsert.access_day_upsert_run,
    "approx_daily_active_users": approx.approx_daily_active_users_table,
    "approx_view_quantiles": approx.approx_view_quantiles_table,
    "course_roster": membership.course_roster_table,
    "course_teacher": membership.course_teacher_table,
    "pivot_attributes": membership.pivot_attributes_table,
    "active_days": views.active_days_table,
    "access_dates": views.access_dates_table,
    "activity_views": views.activity_views_table,
    "load_event_log": event_log.load_event_log_run,
    "activity_catalog": activities.activity_catalog_table,
    "activity_interactions": activities.activity_interactions_table,
    "participation_stats": activities.participation_stats_table,
    "gradebook_lookup": activities.gradebook_lookup_table,
    "glossary_dates": activities.glossary_dates_table,
    "label_week": activities.label_week_table,
    "user_activity_ordinal": activities.user_activity_ordinal_table,
    "staff_response_flag": activities.staff_response_flag_table,
    "activity_slots": matrices.activity_slots_run,
    "activity_grades": activity_reports.activity_grades_report,
    "activity_weeks": activity_reports.activity_weeks_report,
    "activity_visits": activity_reports.activity_visits_report,
    "completion_report": activity_reports.completion_report_run,
    "activity_matrix": matrices.activity_matrix_run,
    "activity_matrix_by_name": matrices.activity_matrix_by_name_run,
    "feedback_matrix": matrices.feedback_matrix_run,
    "message_edges": mail.message_edges_table,
    "unread_messages": mail.unread_messages_table,
    "latest_message_per_user": mail.latest_message_per_user_table,
    "mailbox_counts": mail.mailbox_counts_table,
    "message_counts": mail.message_counts_table,
    "reply_counterpart": mail.reply_counterpart_table,
    "mailbox_report": mailbox.mailbox_report_run,
    "mailbox_report_weekly": mailbox.mailbox_report_weekly_run,
    "conversation_report": mailbox.conversation_report_run,
    "scan_registrar": registrar.scan_registrar_run,
    "roster_count": registrar.roster_count_run,
    "title_case_names": registrar.title_case_names_run,
    "reconcile_roster": roster.reconcile_roster_run,
    "write_enrolments": roster.write_enrolments_run,
    "process_changes": change_feed.process_changes_run,
    "stream_changes": changes.stream_changes_run,
    "apply_changes": change_feed.apply_changes_run,
    "change_enrolments": change_feed.change_enrolments_run,
    "read_since": change_feed.read_since_run,
    "skip_processed": change_feed.skip_processed_run,
    "expire_ledger": change_feed.expire_ledger_run,
    "notification_outbox": change_feed.notification_outbox_run,
    "run_summary": change_feed.run_summary_run,
    "replace_role": change_feed.replace_role_run,
    "process_withdrawals": withdrawals.process_withdrawals_run,
    "update_role": withdrawals.update_role_run,
    "parse_audit_lines": audit.parse_audit_lines_run,
    "read_ledger": ledger.read_ledger_run,
    "study_time": study_time.study_time_run,
    "enrolment_drift": follow_up.enrolment_drift_run,
    "unknown_user_candidates": follow_up.unknown_user_candidates_run,
    "grading_backlog": follow_up.grading_backlog_run,
    "activity_matrix_run": scheduled_reports.activity_matrix_job_run,
    "messaging_run": scheduled_reports.messaging_job_run,
    "change_job_backfill": backfill.change_job_backfill_run,
    "access_bitmaps": day_bitmaps.access_bitmaps_run,
    "calendar_weeks": calendar_report.calendar_weeks_run,
    "aligned_activities": alignment.aligned_activities_run,
    "message_threads": threads.message_threads_run,
    "mistyped_documents": typing_slips.mistyped_documents_run,
    "role_history": role_history.role_history_run,
    "course_progress": progress.course_progress_run,
    "change_coverage": coverage.change_coverage_run,
    "forum_response": forums.forum_response_run,
    "audience_drift": audience.audience_drift_run,
    "stream_first_access": first_access.stream_first_access_run,
    "export_csv": exports.export_csv_run,
}

_HERE = os.path.dirname(__file__)
_SQL_DIRS = ("operators", "plans", "sources", "streaming")


def reference_sql(name: str) -> str | None:
    """The DuckDB SQL stating job ``name``'s result, if it has one."""
    for d in _SQL_DIRS:
        path = os.path.join(_HERE, d, f"{name}.sql")
        if os.path.exists(path):
            with open(path, encoding="utf-8") as f:
                return f.read()
    return None
