import pytest

from rowmill.queries import delivery, devices, parsing, usage
from tests.support.compare import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    parsing.frame_lines: parsing.FRAMED_LINES_SQL,
    devices.prefix_rename_typed: devices.PREFIXED_REPORTS_SQL,
    devices.branch_explode_typed: devices.REPORT_BRANCHES_SQL,
    devices.flatten_structs: devices.STRUCT_LEAVES_SQL,
    devices.cross_explode_arrays: devices.ARRAY_COMBINATIONS_SQL,
    devices.normalise_until_flat: devices.FLAT_REPORTS_SQL,
    usage.int_sum_strict: usage.WRAPPED_SUMS_SQL,
    usage.int_sum_wide: usage.WIDE_SUMS_SQL,
    usage.token_map_by_group: usage.USER_TOKEN_MAPS_SQL,
    usage.token_map_global: usage.GLOBAL_TOKEN_MAP_SQL,
    usage.top_tokens_per_biz: usage.TOP_TOKENS_SQL,
    delivery.file_delivery_report: delivery.FILE_DELIVERIES_SQL,
    delivery.resent_line_report: delivery.RESENT_LINES_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL_BY_QUERY[query], data_dir)
