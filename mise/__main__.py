"""Command line for scheduled runs (also usable through spark-submit).

    python -m mise refresh TABLES OUTPUT            nightly refresh (resumes a stopped run)
    python -m mise subset TABLES OUTPUT CODE...     refresh some branches only
    python -m mise ingest TABLES OUTPUT             bind landed pages, write quarantine
    python -m mise upsert-ledger TABLES OUTPUT      merge landed ledger rows
    python -m mise upsert-enrolments TABLES OUTPUT  merge landed enrolment rows
    python -m mise report NAME TABLES PATH          write one report as Parquet at PATH
    python -m mise refresh-landed TABLES OUTPUT     refresh with all landed pages merged in
    python -m mise stream-pages LANDING OUTPUT CHECKPOINT
                                                    bind landed pages as they arrive
    python -m mise stream-ledger|stream-enrolments|stream-attendance
                   LANDING OUTPUT CHECKPOINT TABLES bind the pages of a report, and publish
                                                    its current table, or the attendance
                                                    summary, under OUTPUT

The stream commands take --page-files and --files-per-batch N.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from mise import schemas
from mise.plans import attendance, enrolment, finance, identity, landing, quality, refresh, reports, risk
from mise.sources.datasets import publish, stage_parquet
from mise.sources.tables import Tables
from mise.streaming import pages as stream_pages
from mise.streaming.common import FILES_PER_BATCH

REPORTS = {
    f.__name__: f
    for f in [
        reports.summary_paid, reports.summary_overdue, reports.summary_upcoming,
        reports.summary_active_contracts, reports.summary_last_presence,
        reports.summary_attendance_totals, reports.summary_attendance_30d, reports.student_overview,
        reports.load_payment_ledger, reports.load_payment_detail, reports.load_debts,
        reports.load_receivables, reports.load_enrolments, reports.load_attendance,
        finance.ledger_newest_first, finance.payments_in_date_range, finance.unmatched_payments,
        finance.orphan_payment_lines, finance.monthly_revenue_by_branch, finance.payment_method_mix,
        finance.late_payments_by_month, finance.overdue_by_course, finance.interest_charges_by_branch,
        finance.upcoming_receipts_by_month, finance.branch_financial_position,
        finance.approx_payment_quantiles, finance.debtor_contact_list, finance.payments_by_staff_user,
        finance.revenue_rollup, finance.revenue_by_course, finance.overdue_aging,
        enrolment.active_headcount_by_day, enrolment.enrolment_flow_complete,
        enrolment.withdrawals_by_month, enrolment.enrolments_by_cycle, enrolment.class_roster_status,
        enrolment.student_name_spellings, enrolment.students_without_enrolment,
        attendance.attendance_rate_by_class, attendance.attendance_by_shift,
        attendance.branch_daily_attendance, attendance.lesson_roll_call,
        attendance.lessons_per_professor, attendance.kitchen_room_usage,
        attendance.attendance_status_pivot, attendance.students_at_risk, attendance.absence_streaks,
        attendance.approx_distinct_students_by_month, attendance.attendance_without_enrolment,
        quality.profile_report_quality, quality.duplicate_report_rows,
        identity.student_identity_links, risk.withdrawal_risk_model,
        landing.fetch_completeness, landing.ledger_state_transitions,
    ]
}


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the stream commands over the files that have landed."""
    how = {"max_files_per_trigger": args.files_per_batch, "page_files": args.page_files}
    report = args.command.removeprefix("stream-")
    if report == "pages":
        stream_pages.bind_landed_pages(spark, args.landing, args.output, args.checkpoint, **how)
        return
    stream_pages.bind_landed_pages(spark, args.landing, args.output, args.checkpoint, report=report, **how)
    tables = Tables(spark, args.tables)
    name, _ = schemas.REPORTS[report]
    if report == "attendance":
        name = "frequencia_sum"
        current = stream_pages.read_attendance_summary(spark, args.output, tables.attendance_report, tables.branches)
    else:
        current = stream_pages.read_report(spark, args.output, getattr(tables, name), report)
    publish(spark, args.output, name, stage_parquet(current, args.output, name, "current"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mise", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ["refresh", "refresh-landed", "ingest", "upsert-ledger", "upsert-enrolments"]:
        p = sub.add_parser(name)
        p.add_argument("tables")
        p.add_argument("output")
    p = sub.add_parser("subset")
    p.add_argument("tables")
    p.add_argument("output")
    p.add_argument("codes", nargs="+", type=int)
    p = sub.add_parser("report")
    p.add_argument("name", choices=sorted(REPORTS))
    p.add_argument("tables")
    p.add_argument("path")
    for name in ["stream-pages", "stream-ledger", "stream-enrolments", "stream-attendance"]:
        p = sub.add_parser(name)
        p.add_argument("landing")
        p.add_argument("output")
        p.add_argument("checkpoint")
        if name != "stream-pages":
            p.add_argument("tables")
        p.add_argument("--page-files", action="store_true", help="the landing folder holds JSON page files")
        p.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"mise {args.command}").getOrCreate()
    if args.command == "refresh":
        refresh.resume_refresh(spark, args.tables, args.output).show(truncate=False)
    elif args.command == "subset":
        refresh.refresh_branch_subset(spark, args.tables, args.codes, args.output).show(truncate=False)
    elif args.command == "ingest":
        landing.ingest_landed_pages(spark, args.tables, args.output).groupBy("report").count().show()
    elif args.command == "upsert-ledger":
        print(landing.upsert_payment_ledger(spark, args.tables, args.output).count(), "ledger rows")
    elif args.command == "upsert-enrolments":
        print(landing.upsert_enrolments(spark, args.tables, args.output).count(), "enrolment rows")
    elif args.command == "report":
        REPORTS[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.path)
    elif args.command == "refresh-landed":
        pages = Tables(spark, args.tables).landed_pages
        print(refresh.refresh_landed_reports(spark, args.tables, pages, args.output).count(), "overview rows")
    else:
        stream(spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
