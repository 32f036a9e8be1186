"""Totals over all cells are aggregated, not gathered in one task."""

from notetopics.llm import mixing


def test_totals_need_no_window_over_all_cells(spark):
    rows = [(f"s{i % 7}", "en" if i % 3 else "fr", "general", 1 + i % 5) for i in range(200)]
    cells = mixing.cell_probabilities(
        spark.createDataFrame(rows, "source string, lang string, topic string, tokens long"))
    plan = cells._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(" in plan and "windowspecdefinition(specified" not in plan
    assert all(0 < r.probability <= 1 for r in cells.collect())
