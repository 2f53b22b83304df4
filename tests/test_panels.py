"""Dashboard panels for a single filter selection, and their consistency with the saved views dashboard."""

import csv
from datetime import date

import pytest

from stagewise import schemas
from stagewise.analytics.panels import (
    DETAIL_LABELS,
    EMPTY_FACT_NOTICE,
    Dashboard,
    SavedViewsDashboard,
    open_dashboard,
)
from stagewise.analytics.selections import Selection
from stagewise.operators.fact import order_fact, order_fact_extended
from stagewise.sources.scratch import stash
from stagewise.sources.tables import create_literal_df
from stagewise.sources.warehouse import FACT_TABLE
from tests.support import cases
from tests.support.compare import assert_same_rows, get_physical_plan

JANUARY_3 = date(2024, 1, 3)


@pytest.fixture(scope="module")
def fact(spark):
    return stash(order_fact(*cases.tables(spark), include_cancelled=True))


@pytest.mark.parametrize(
    ("selection", "numbers"),
    [
        (Selection(date_from=JANUARY_3, date_to=JANUARY_3), [2, 4, 6, 8]),
        (
            Selection(
                priorities=["Critical", "Rush"], teams=["Team C", "Team D", "Team D"]
            ),
            [7, 8],
        ),
        (Selection(regions=[]), []),
        (Selection(date_from=JANUARY_3, date_to=date(2024, 1, 1)), []),
    ],
)
def test_selection_filters_orders(fact, selection, numbers):
    assert_same_rows(
        selection.apply(fact).select("order_id"),
        [(cases.order_id(n),) for n in numbers],
    )


def test_filters_are_pushed_down_to_scan(fact):
    plan = get_physical_plan(
        Selection(teams=["Team A", "Team B"], date_to=JANUARY_3).apply(fact)
    )
    assert "In(fulfillment_team" in plan and "LessThan(order_date" in plan


def test_cancelled_orders_count_toward_volume_but_not_service_kpis(fact):
    kpis = Dashboard(fact, Selection(teams=["Team A"])).kpis().first()
    assert kpis[:4] == (10, 4, 3, 1)
    assert kpis[-4:] == ("4", "100.0%", "0.0%", "73 hrs")


def test_order_with_unknown_on_time_status_lowers_on_time_rate(spark):
    assert (
        Dashboard(order_fact_extended(*cases.tables(spark)))
        .kpis()
        .first()
        .on_time_label
        == "44.4%"
    )


def test_saved_view_panels_match_equivalent_selection(spark, fact):
    filter_values = (["Midwest", None], ["Standard", "Critical"], None, None, JANUARY_3)
    selection_panels = Dashboard(fact, Selection(*filter_values)).panels()
    saved_view_panels = SavedViewsDashboard(
        fact,
        create_literal_df(spark, [(1, "", *filter_values)], schemas.SAVED_VIEWS_SCHEMA),
    ).panels()
    assert selection_panels["detail"].columns == list(DETAIL_LABELS.values())
    for name, panel in selection_panels.items():
        assert_same_rows(saved_view_panels[name].drop("view_id"), panel)


def test_empty_fact_table_logs_notice(warehouse, fact, caplog):
    assert warehouse.replace(FACT_TABLE, fact.limit(0)).row_count == 0
    assert open_dashboard(warehouse).kpis().first()[:5] == (0, 0, 0, 0, None)
    assert EMPTY_FACT_NOTICE in caplog.text
