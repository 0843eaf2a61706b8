"""Course paths, distinct students and attendance breaks against counting in plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from mise.plans import attendance, courses, identity, periods, reports
from mise.plans.reports import Reports
from tests import golden
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_course_paths(spark, scale):
    people = {(r.Unidade, r.CodigoAluno): r.person_key for r in identity.student_identity_links(spark, data_dir(scale)).collect()}
    began = defaultdict(dict)
    for r in reports.load_enrolments(spark, data_dir(scale)).where("DataMatricula IS NOT NULL AND trim(Curso) <> ''").collect():
        student, course = (r.Unidade, r.CodigoAluno), r.Curso.strip(" ").lower()
        days = began[people.get(student, student)]
        days[course] = min(days.get(course, r.DataMatricula), r.DataMatricula)
    several = [days for days in began.values() if len(days) > 1]
    followed = Counter(
        path
        for days in several
        for n in range(2, len(days) + 1)
        for path in combinations(sorted(days, key=days.get), n)
        if all(days[a] < days[b] for a, b in pairwise(path))
    )
    want = {(" > ".join(p), len(p), n, n / len(several)) for p, n in followed.items() if n / len(several) >= 0.02}
    got = {tuple(r) for r in courses.course_paths(spark, data_dir(scale), 0.02).collect()}
    assert got == want and got


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_students_of_any_period(spark, out_dir, scale):
    present = Reports(spark, data_dir(scale)).attendance.where("Unidade IS NOT NULL AND DataAula IS NOT NULL AND Presente = 'Presente'")
    rows = present.select("Unidade", "CodigoAluno", "DataAula").distinct().collect()
    D = dt.date
    asked = [(D(2021, 1, 1), D(2021, 12, 31)), (D(2020, 2, 11), D(2022, 5, 3)), (D(2023, 3, 4), D(2023, 3, 4)), (D(2024, 2, 10), D(2024, 2, 5))]
    default = periods.distinct_students_any_period(spark, data_dir(scale), output_dir=out_dir)
    sketches = periods.read_dataset(spark, out_dir, periods.SKETCHES)
    for got, spans in ((periods.distinct_students(sketches, asked), asked), (default, periods.trailing_years(sketches))):
        want = defaultdict(set)
        for r in rows:
            for a, b in spans:
                if a <= r.DataAula <= b:
                    want[r.Unidade, a, b].add(r.CodigoAluno)
        found = {tuple(r[:3]): r.students_est for r in got.collect()}
        assert found.keys() == want.keys() and found
        assert all(abs(found[k] - len(v)) <= 0.05 * len(v) for k, v in want.items())
    months = [b for _, b in periods.trailing_years(sketches)]
    first, last = min(r.DataAula for r in rows), max(r.DataAula for r in rows)
    assert (months[0].year, months[0].month, months[-1].year, months[-1].month) == (first.year, first.month, last.year, last.month)
    assert all(a.day == 1 and (b + dt.timedelta(1)) == a.replace(year=a.year + 1) for a, b in periods.trailing_years(sketches))


def strongest_split(days):
    """(strength, date, marks and presences before and after) of {date: [present, ...]}."""
    best = None
    marks = [x for day in days.values() for x in day]
    m, p = len(marks), sum(marks)
    for day in sorted(days)[1:]:
        before = [x for d, xs in days.items() if d < day for x in xs]
        m1, p1 = len(before), sum(before)
        m2, p2 = m - m1, p - p1
        strength = m * (p1 * m2 - p2 * m1) ** 2 / (m1 * m2 * p * (m - p)) if 0 < p < m else 0
        if best is None or strength > best[0] * (1 + 1e-12):
            best = strength, day, m1, m2, p1 / m1, p2 / m2
    return best


@pytest.mark.parametrize("scale", SCALES)
def test_attendance_breaks(spark, scale):
    days = defaultdict(lambda: defaultdict(list))
    marks = Reports(spark, data_dir(scale)).attendance.where(
        "SalaAula LIKE '%Cozinha%' AND NomeTurma IS NOT NULL AND DataAula IS NOT NULL AND Presente IN ('Presente', 'Ausente', 'Justificado')"
    )
    for r in marks.select("Unidade", "NomeTurma", "DataAula", "Presente").collect():
        days[r.Unidade, r.NomeTurma][r.DataAula].append(r.Presente == "Presente")
    want = {k: s for k, v in days.items() if (s := strongest_split(v)) and s[0] >= 2}
    got = {(r.Unidade, r.NomeTurma): r for r in attendance.attendance_breaks(spark, data_dir(scale), 2).collect()}
    assert got.keys() == want.keys() and got
    for key, (strength, day, *rest) in want.items():
        r = got[key]
        assert (r.break_on, r.marks_before, r.marks_after) == (day, *rest[:2])
        assert [r.rate_before, r.rate_after, r.strength] == pytest.approx([*rest[2:], strength])


def test_a_planted_break_is_found(spark, out_dir):
    """A made-up class that most students stop attending in May."""
    rows = [
        dict(Unidade="N", CodigoAluno=str(s), NomeTurma="T", DataAula=f"{d}/{m}/2023", HorarioAula="09:00", SalaAula="Cozinha",
             Presente="Presente" if (s * 7 + d + m) % 10 < (9 if m < 5 else 3) else "Ausente")
        for m in range(1, 10) for d in (3, 17) for s in range(12)
    ]
    golden.report(spark, golden.schemas.ATTENDANCE_COLUMNS, rows).write.parquet(f"{out_dir}/attendance_report.parquet")
    golden.branches(spark).write.parquet(f"{out_dir}/branches.parquet")
    (found,) = attendance.attendance_breaks(spark, out_dir).collect()
    assert found.break_on == dt.date(2023, 5, 3) and found.rate_before > 0.8 > 0.4 > found.rate_after


def test_named_statuses_have_columns(spark):
    usual = attendance.attendance_status_pivot(spark, data_dir("odd"))
    named = attendance.attendance_status_pivot(spark, data_dir("odd"), ["Presente (reposição)", "Presente"])
    assert named.columns[3:] == ["Presente (reposição)", "Presente", "sem_status", "outros"]
    key = ["Unidade", "CodigoAluno", "NomeTurma"]
    got = {tuple(r[c] for c in key): r for r in named.collect()}
    for r in usual.collect():
        n = got[tuple(r[c] for c in key)]
        assert n["Presente (reposição)"] == r.outros.get("Presente (reposição)", 0) and n.Presente == r.Presente
        assert n.outros.get("Ausente", 0) == r.Ausente
