from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from spokehouse.cli import build_parser, main
from spokehouse.jobs.customer_history import CUSTOMERS_AS_OF_SQL
from spokehouse.sources.database import work_database

pytestmark = pytest.mark.usefixtures("spark")


def test_options_are_parsed_as_parameter_types():
    parse = build_parser().parse_args
    options = parse(
        "load-weather --zone z --warehouse w --landing-dates 2020-01-06 2020-01-07".split()
    )
    assert options.landing_dates == [date(2020, 1, 6), date(2020, 1, 7)]
    assert parse(
        "mark-down-products --table t --factor 0.85".split()
    ).factor == Decimal("0.85")
    assert parse(
        "load-staged-files --zone z --warehouse w --abort-on-error".split()
    ).abort_on_error
    assert "customer-spend" in build_parser().format_help()


def test_load_trips_reports_loaded_and_rejected_counts(spark, folder, capsys):
    # Synthetic file with one valid record and one truncated record.
    Path(folder, "trips.csv").write_text(
        "header\n1,2020-01-06 10:00:00,,1,2.5,3,4,cash,5,0,5\n1,2020-01\n"
    )
    with work_database(spark) as database:
        target_args = [
            "--database",
            database.url,
            "--table",
            "trips",
            "--chunk-size",
            "100",
        ]
        assert main(["load-trips", "--source-folder", folder, *target_args]) == 0
    assert "loaded=1, left_out=1" in capsys.readouterr().out
