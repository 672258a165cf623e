"""Every page report for a single year and for all windows at once, against plain Python over made-up rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import Row

from spendscope.operators import reports, windows
from spendscope.plans import pack
from spendscope.plans.storage import read_outputs

MONEY = ("office_spend", "travel_spend", "uncapped_spend_total", "total_spend")
YEARS = ["21_22", "22_23", "23_24"]


def made_up_scores() -> list[Row]:
    pick, rows = random.Random(3), []
    for i in range(260):
        amounts = {c: pick.choice([None, 0.0, -5.0, 40.0, float(pick.randrange(1000))]) for c in MONEY}
        rows.append(
            Row(
                file_id=i % 5, record_no=i, source_url=f"u{i % 5}", source_file="f", constituency=f"seat {i}", review_rank=i + 1,
                mp_name=pick.choice([None, "Ada", "Bo", "Cy", f"Member {i % 40}"]), financial_year=pick.choice([*YEARS, "22_23", None, "", "ALL"]),
                peer_group=pick.choice("gggh"), risk_priority=pick.choice(["High", "Medium", "Low", "Low"]), risk_flag_count=pick.randrange(4),
                risk_explanations=f"because {i}", overall_utilisation_pct=pick.choice([None, 20.0, 99.5, 151.0, -1.0]), **amounts,
            )
        )
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_scores()


@pytest.fixture(scope="module")
def scored(spark, rows):
    kinds = {int: "long", float: "double", str: "string"}
    schema = ", ".join(f"{c} {kinds[next(type(r[c]) for r in rows if r[c] is not None)]}" for c in rows[0].__fields__)
    return spark.createDataFrame([tuple(r) for r in rows], schema).cache()


@pytest.fixture(scope="module")
def validation(spark):
    checks = [("a", "review", 5, 9.0), ("b", "pass", 0, 0.0), ("c", "review", 7, 9.0), ("d", "review", 1, 30.0), ("e", "review", 2, 1.0), ("f", "fail", 1, 100.0)]
    return spark.createDataFrame([(n, n, s, i, p) for n, s, i, p in checks], "check_name string, column_name string, status string, issue_count long, issue_pct double")


def _descending(rows, metric):
    tie = [(-ord(r.source_url[1]), r.record_no) for r in rows]
    return [r for _, r in sorted(zip(((r[metric] is None, -(r[metric] or 0), *t) for r, t in zip(rows, tie)), rows), key=lambda x: x[0])]


def worked_out(rows: list[Row], year: str) -> dict[str, list[tuple]]:
    """Each report's rows for one window, by loops over the window's rows."""
    window = [r for r in rows if year == "ALL" or r.financial_year == year]
    groups, names = defaultdict(list), defaultdict(list)
    for r in window:
        groups[r.peer_group].append(r)
        if r.mp_name is not None:
            names[r.mp_name].append(r)
    out = {
        "distinct_options": [("year", i + 1, y) for i, y in enumerate(sorted({r.financial_year for r in rows} - {None}))] + [("mp_name", i + 1, n) for i, n in enumerate(sorted(names))],
        "overview_kpis": [(
            len(window), sum(r.risk_priority == "High" for r in window), sum(r.risk_priority == "Medium" for r in window),
            sum(r.total_spend or 0 for r in window), fmean(r.overall_utilisation_pct or 0 for r in window),
        )],
        "priority_distribution": list(Counter({p: sum(r.risk_priority == p and r.mp_name is not None for r in window) for p in {r.risk_priority for r in window}}).items()),
        "review_queue": [tuple(r[c] for c in reports.QUEUE_COLUMNS) for r in window[:25]],
        "peer_table": [(g, i + 1, *(r[c] for c in reports.PEER_TABLE_COLUMNS)) for g, members in groups.items() for i, r in enumerate(_descending(members, "total_spend")[:15])],
        "top_n_metrics": [
            (m, i + 1, r.mp_name, r.financial_year, r[m], r.risk_priority)
            for m in reports.TOP_N_METRICS for i, r in enumerate(_descending([r for r in window if r[m] is not None], m)[:10])
        ],
    }
    means = {g: fmean(r.risk_flag_count for r in members) for g, members in groups.items()}
    out["top_peer_group"] = [min(means.items(), key=lambda x: (-x[1], x[0]))]
    spent = [r for r in window if r.total_spend is not None]
    low, high = min(r.total_spend for r in spent), max(r.total_spend for r in spent)
    width = (high - low) / 30
    bins = Counter((min(int((r.total_spend - low) / width) + 1, 30), r.risk_priority) for r in spent)
    out["spend_histogram"] = [(b, low + (b - 1) * width, low + b * width, p, n) for (b, p), n in bins.items()]
    profiles, comparison = [], []
    for name, members in names.items():
        last = min(members, key=lambda r: (r.financial_year is None, [-ord(c) for c in r.financial_year or ""] + [0], -ord(r.source_url[1]), r.record_no))
        group = groups[last.peer_group]
        averages = [fmean(v) if (v := [r[c] for r in group if r[c] is not None]) else None for _, c in reports.PROFILE_METRICS]
        rank = next(i for i, r in enumerate(_descending(group, "total_spend")) if r.mp_name == name) + 1
        profiles.append((*(last[c] for c in reports.PROFILE_COLUMNS), rank, len(group), *averages))
        comparison += [(name, label, last[c] or 0.0, a) for (label, c), a in zip(reports.PROFILE_METRICS, averages)]
    out["entity_profiles_all"], out["peer_comparison"] = profiles, comparison
    repeats = len(window) - len({(r.mp_name, r.financial_year) for r in window})
    odd = sum(r.overall_utilisation_pct is not None and not 0 <= r.overall_utilisation_pct <= 150 for r in window)
    critical = sum(any(r[c] is None for c in reports.CRITICAL_FIELDS) for r in window)
    negative = sum(any((r[c] or 0) < 0 for c in reports.NEGATIVE_FIELDS if c in MONEY) for r in window)
    out["qa_exceptions"] = [(4, critical, negative, repeats + odd)]
    out["qa_highlights"] = [(1, "d", "d", 1, 30.0), (2, "c", "c", 7, 9.0), (3, "a", "a", 5, 9.0)]
    return out


def _comparable(rows) -> list[str]:
    return sorted(repr([float(f"{v:.9g}") if isinstance(v, float) else v for v in r]) for r in rows)


def test_reports_of_one_year(scored, validation, rows):
    for year in ("22_23", "ALL"):
        window = reports.filter_year(scored, year)
        expected = worked_out(rows, year)
        got = {name: getattr(reports, name)(window) for name in expected if name not in ("distinct_options", "qa_highlights", "qa_exceptions")}
        got |= {"distinct_options": reports.distinct_options(scored, window), "qa_exceptions": reports.qa_exceptions(validation, window), "qa_highlights": reports.qa_highlights(validation)}
        for name, frame in got.items():
            assert _comparable(frame.collect()) == _comparable(expected[name]), (year, name)
        ranks = {(r[0], r[4], *r[10:12]) for r in expected["entity_profiles_all"]}
        assert {tuple(r) for r in reports.peer_rank(window).collect()} == ranks


def test_published_pages_hold_every_window(spark, scored, validation, rows, tmp_path):
    out = str(tmp_path)
    summary = {r.year_window: r for r in pack.publish_review_pages(scored, validation, out).collect()}
    assert set(summary) == {"ALL", *YEARS}
    stored = {name: read_outputs(spark, out, name) for name in worked_out(rows, "ALL")}
    tables = {name: (t.columns, t.collect()) for name, t in stored.items()}
    for year in summary:
        expected = worked_out(rows, year)
        for name, (columns, members) in tables.items():
            mine = [[v for c, v in zip(columns, r) if c != "year_window"] for r in members if r.year_window == year]
            assert _comparable(mine) == _comparable(expected[name]), (year, name)
        assert tuple(summary[year])[1:] == pytest.approx((*expected["overview_kpis"][0], expected["top_peer_group"][0][0], *expected["qa_exceptions"][0][1:]))
    # A later run takes the place of this one, also when it has no rows.
    assert pack.publish_review_pages(scored.limit(0), validation, out).count() == 0


def test_a_row_belongs_to_all_years_and_its_own(scored, rows):
    counts = Counter(r.year_window for r in windows.year_windows(scored).collect())
    assert counts == Counter(["ALL"] * len(rows) + [r.financial_year for r in rows if r.financial_year in YEARS])
