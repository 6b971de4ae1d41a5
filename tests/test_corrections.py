"""Corrected loads against their reference statements, and a load that runs twice."""

import pytest

from tests.compare import compare, duck_connection
from tradelake.jobs import INCOMING_DIR
from tradelake.plans import corrections
from tradelake.plans.storage import Lake
from tradelake.sources.tables import read_deliveries
from tradelake.sql import reports as R


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_corrected_product_totals(spark, data_root, data):
    folder = f"{data_root}/{data}"
    result = corrections.corrected_product_totals(spark, folder)
    assert not compare(result, duck_connection(folder), R.CORRECTED_PRODUCT_TOTALS_SQL)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_known_content_is_loaded_once(spark, data_root, data, scratch):
    folder, lake = f"{data_root}/{data}", Lake(f"{scratch}/lake")
    for _ in range(2):
        corrections.load_new_content(read_deliveries(spark, folder), lake, INCOMING_DIR)
        result = corrections.content_report(spark, lake)
        assert not compare(result, duck_connection(folder), R.LOAD_SKIPPING_KNOWN_CONTENT_SQL)
