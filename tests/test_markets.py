"""Menus of one city compared with each other."""

from __future__ import annotations

import random

from feedmart.operators.markets import similar_menus


def test_similar_menus_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    dishes = "Cafe Goan Pizza Sushi Tapas Thai Vegan Wine".split()
    texts = {tuple(sorted(draw.sample(dishes, draw.choice([1, 2, 2, 3, 5, 7])))) for _ in range(120)}
    rows = [(1, "Made-up City", list(m), i, draw.choice([None, 3.5, 4.0])) for i, m in enumerate(sorted(texts))]
    menus = spark.createDataFrame(rows, "country_code int, city string, menu array<string>, menu_id long, rating double")

    want = set()
    for _, _, menu, own, _ in rows:
        near = []
        for _, _, other_menu, other, rating in rows:
            if common := len({*menu} & {*other_menu}):
                near.append((-common / len({*menu} | {*other_menu}), rating is None, -(rating or 0), other))
        want |= {(own, other, -negative) for negative, _, _, other in sorted(near)[:4]}
    for most in (1, 2, 4):
        assert {tuple(r) for r in similar_menus(menus, 4, most).collect()} == want


def test_common_cuisines_do_not_make_all_pairs(spark):
    """Every menu has one cuisine in common with all others."""
    rows = [(1, "Made-up City", ["Cafe", f"Dish {i:04d}"], i, None) for i in range(2000)]
    menus = spark.createDataFrame(rows, "country_code int, city string, menu array<string>, menu_id long, rating double")
    found = similar_menus(menus, 3)
    assert found.count() == 6000
    plan = found._jdf.queryExecution().executedPlan()
    found._jdf.queryExecution().toRdd().count()
    counts = [int(n.replace(",", "")) for n in _row_counts(spark, plan)]
    assert max(counts) < 100_000


def _row_counts(spark, plan) -> list[str]:
    """Rows that each step of an executed plan has given."""
    steps, found = [plan], []
    while steps:
        step = steps.pop()
        kind = step.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            steps.append(step.executedPlan())
        elif kind.endswith("QueryStageExec"):
            steps.append(step.plan())
        metric = step.metrics().get("numOutputRows")
        if metric.isDefined():
            found.append(str(metric.get().value()))
        steps += [step.children().apply(i) for i in range(step.children().size())]
    return found
