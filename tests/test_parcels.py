import pytest

from tests.conftest import data_dir
from tests.oracle import assert_matches_sql
from tractwise.plans import features, parcels

CASES = [
    (parcels.numeric_only, parcels.NUMERIC_ONLY_SQL),
    (parcels.without_feature_sources, parcels.WITHOUT_FEATURE_SOURCES_SQL),
    (parcels.one_record_per_parcel, parcels.ONE_RECORD_PER_PARCEL_SQL),
    (parcels.resent_sale_copies, parcels.RESENT_SALE_COPIES_SQL),
    (parcels.single_unit_parcels, parcels.SINGLE_UNIT_PARCELS_SQL),
    (parcels.single_unit_rule_gains, parcels.SINGLE_UNIT_RULE_GAINS_SQL),
    (parcels.plausible_parcels, parcels.PLAUSIBLE_PARCELS_SQL),
    (parcels.la_midcentury_parcels, parcels.LA_MIDCENTURY_PARCELS_SQL),
    (parcels.parcels_by_value, parcels.PARCELS_BY_VALUE_SQL),
    (parcels.first_parcels, parcels.FIRST_PARCELS_SQL),
    (parcels.table_info, parcels.TABLE_INFO_SQL),
    (parcels.describe_columns, parcels.DESCRIBE_COLUMNS_SQL),
    (parcels.describe_by_county, parcels.DESCRIBE_BY_COUNTY_SQL),
    (parcels.value_quartiles_by_county, parcels.VALUE_QUARTILES_BY_COUNTY_SQL),
    (parcels.land_use_counts, parcels.LAND_USE_COUNTS_SQL),
    (parcels.distinct_zips_per_county, parcels.DISTINCT_ZIPS_PER_COUNTY_SQL),
    (parcels.county_means, parcels.COUNTY_MEANS_SQL),
    (parcels.nulls_by_column, parcels.NULLS_BY_COLUMN_SQL),
    (parcels.column_completeness, parcels.COLUMN_COMPLETENESS_SQL),
    (parcels.row_null_count, parcels.ROW_NULL_COUNT_SQL),
    (parcels.nulls_by_row, parcels.NULLS_BY_ROW_SQL),
    (parcels.sparse_column_decisions, parcels.SPARSE_COLUMN_DECISIONS_SQL),
    (parcels.drop_sparse_rows, parcels.DROP_SPARSE_ROWS_SQL),
    (features.county_labels, features.COUNTY_LABELS_SQL),
    (features.one_hot_county, features.ONE_HOT_COUNTY_SQL),
    (features.derive_features, features.DERIVE_FEATURES_SQL),
    (features.rescale_coordinates, features.RESCALE_COORDINATES_SQL),
    (features.cast_integers, features.CAST_INTEGERS_SQL),
    (features.bin_bedrooms, features.BIN_BEDROOMS_SQL),
    (features.bin_year_built, features.BIN_YEAR_BUILT_SQL),
    (features.land_use_codes, features.LAND_USE_CODES_SQL),
    (features.fill_heating_none, features.FILL_HEATING_NONE_SQL),
    (features.cap_bed_bath_ratio, features.CAP_BED_BATH_RATIO_SQL),
    (features.three_way_split, features.THREE_WAY_SPLIT_SQL),
    (features.impute_median, features.IMPUTE_MEDIAN_SQL),
    (features.impute_mode, features.IMPUTE_MODE_SQL),
    (features.upper_outlier_distance, features.UPPER_OUTLIER_DISTANCE_SQL),
    (features.iqr_filter, features.IQR_FILTER_SQL),
    (features.county_iqr_filter, features.COUNTY_IQR_FILTER_SQL),
    (features.location_density_grid, features.LOCATION_DENSITY_GRID_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, query, sql):
    odd = data_dir("odd")
    assert_matches_sql(query(spark, odd), odd, sql)


def test_added_queries(spark, sf001):
    from tractwise.plans import exploration

    assert_matches_sql(parcels.land_use_code_counts(spark, sf001), sf001, parcels.LAND_USE_CODE_COUNTS_SQL)
    assert_matches_sql(
        exploration.county_bedroom_logerror_means(spark, sf001), sf001, exploration.COUNTY_BEDROOM_LOGERROR_MEANS_SQL
    )
    hist = parcels.parcel_value_histograms(spark, sf001).collect()
    from tests.oracle import duckdb_connection

    con = duckdb_connection(sf001)
    for c in parcels.HISTOGRAM_COLUMNS:
        rows = [r for r in hist if r["column_name"] == c]
        assert [r["bin"] for r in sorted(rows, key=lambda r: r["bin"])] == list(range(20))
        assert sum(r["n"] for r in rows) == con.execute(f"SELECT count({c}) FROM properties").fetchone()[0]
