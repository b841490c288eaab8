"""Each job against its DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import pytest

from basketworks.plans import books, jobs, news, orders, text
from tests.compare import assert_same
from tests.conftest import sf_dir

CASES = [
    (orders.clean_baskets, orders.CLEAN_BASKETS_SQL),
    (orders.clean_basket_lines, orders.CLEAN_BASKET_LINES_SQL),
    (orders.clean_baskets_repaired, orders.CLEAN_BASKETS_REPAIRED_SQL),
    (orders.order_lines_joined, orders.ORDER_LINES_JOINED_SQL),
    (orders.product_sales, orders.PRODUCT_SALES_SQL),
    (orders.product_reorder_features, orders.PRODUCT_REORDER_FEATURES_SQL),
    (orders.user_order_features, orders.USER_ORDER_FEATURES_SQL),
    (orders.user_product_set, orders.USER_PRODUCT_SET_SQL),
    (orders.user_product_list, orders.USER_PRODUCT_LIST_SQL),
    (orders.order_basket_size, orders.ORDER_BASKET_SIZE_SQL),
    (orders.user_avg_basket_size, orders.USER_AVG_BASKET_SIZE_SQL),
    (orders.user_product_lines, orders.USER_PRODUCT_LINES_SQL),
    (orders.user_product_stats, orders.USER_PRODUCT_STATS_SQL),
    (orders.user_product_last_order, orders.USER_PRODUCT_LAST_ORDER_SQL),
    (orders.user_product_cross_features, orders.USER_PRODUCT_CROSS_FEATURES_SQL),
    (orders.user_product_share, orders.USER_PRODUCT_SHARE_SQL),
    (orders.user_reorder_rate, orders.USER_REORDER_RATE_SQL),
    (orders.user_favorite_product, orders.USER_FAVORITE_PRODUCT_SQL),
    (orders.product_buyer_counts, orders.PRODUCT_BUYER_COUNTS_SQL),
    (orders.order_hour_profile, orders.ORDER_HOUR_PROFILE_SQL),
    (orders.user_last_basket, orders.USER_LAST_BASKET_SQL),
    (orders.user_feature_table, orders.USER_FEATURE_TABLE_SQL),
    (orders.reject_rows, orders.REJECT_REPORT_SQL),
    (orders.reject_report, orders.REJECT_REPORT_SQL),
    (orders.user_product_repurchase_cycle, orders.USER_PRODUCT_REPURCHASE_CYCLE_SQL),
    (orders.top_products, orders.TOP_PRODUCTS_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.corpus_tokens, text.CORPUS_TOKENS_SQL),
    (text.word_file_frequency, text.WORD_FILE_FREQUENCY_SQL),
    (text.top_words, text.TOP_WORDS_SQL),
    (text.build_lexicon, text.BUILD_LEXICON_SQL),
    (books.longest_book, books.LONGEST_BOOK_SQL),
    (books.shortest_book, books.SHORTEST_BOOK_SQL),
    (books.longest_edition_per_title, books.LONGEST_EDITION_PER_TITLE_SQL),
    (news.clean_lexicon, news.CLEAN_LEXICON_SQL),
    (jobs.feature_transform_job, jobs.FEATURE_TRANSFORM_JOB_SQL),
    (jobs.unfiltered_feature_job, jobs.UNFILTERED_FEATURE_JOB_SQL),
    (jobs.last_order_check_job, jobs.LAST_ORDER_CHECK_JOB_SQL),
    (jobs.pair_feature_matrix, jobs.PAIR_FEATURE_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, job, sql, folder):
    from tests.conftest import duck_views
    assert_same(job(spark, sf_dir(folder)), duck_views(sf_dir(folder)), sql)
