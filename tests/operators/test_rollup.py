from decimal import Decimal

from hypothesis import given
from hypothesis import strategies as st

from billfold.operators.columns import create_literal_table
from billfold.operators.rollup import roll_up, roll_up_jobs, roll_up_orders
from billfold.sources.schemas import JOB_FEED, ORDER_FEED
from tests.support.frames import assert_rows
from tests.support.tables import make_arrow_table, make_job_line

TOTALS = ("job_number", "job_number_plus", "sum_of_revenue", "count_of_matches")


def jobs(spark, lines, markets=(("Gazette", "East"),), **options):
    typed_df = JOB_FEED.typed(
        spark.createDataFrame(make_arrow_table("job_feed", lines))
    )
    pubs, market_names = zip(*markets)
    return roll_up_jobs(
        typed_df, create_literal_table(spark, pub=pubs, market=market_names), **options
    )


def test_takes_first_non_null_value_per_column(spark):
    lines = [
        make_job_line(7, "junk", section_name=" "),
        make_job_line(7, 10, section_name="b", full_name_lf="x"),
        make_job_line("7.0", 5, full_name_lf="y"),
    ]
    columns = (
        "full_name_lf",
        "section_name",
        "revenue",
        "sum_of_revenue",
        "count_of_matches",
    )
    assert_rows(jobs(spark, lines), [("x", " ", 10, 15, 3)], *columns)


def test_market_join_fans_out_on_duplicate_publications(spark):
    lines = [
        make_job_line(7, 10, pub=" GAZETTE"),
        make_job_line(8, 1, pub="Post"),
        make_job_line(9, 1, pub=None),
    ]
    markets = [("Gazette", "East"), ("gazette ", "East"), (None, "West")]
    assert_rows(jobs(spark, lines, markets), [("East7", "7", 20, 2)], *TOTALS)


def test_grouping_key_concatenates_market_and_job_number(spark):
    lines = [
        make_job_line(23, 1, pub="p"),
        make_job_line(123, 2, pub="q"),
        make_job_line(23, 4, pub="r"),
    ]
    lines += [make_job_line(None, 8, pub="q"), make_job_line("ADJ", 16, pub="q")]
    expected = [("A123", "23", 3, 2), ("23", "23", 4, 1), ("A<NA>", "<NA>", 24, 2)]
    assert_rows(
        jobs(spark, lines, [("p", "A1"), ("q", " A"), ("r", "nan")]), expected, *TOTALS
    )


def test_options_keep_zero_total_jobs_and_rename_count_column(spark):
    lines = [make_job_line(7, amount) for amount in ("0.1", "0.2", "-0.3")]
    assert jobs(spark, lines).isEmpty()
    assert_rows(
        jobs(spark, lines, keep_zero=True, count="n"), [(0, 3)], "sum_of_revenue", "n"
    )


def test_orders_drop_exact_zeros_and_null_keys_but_keep_negatives(spark):
    amounts = [(1, 0.1), (1, 0.2), (1, -0.3), (2, -3.0), (2, None), (None, 9.0)]
    lines = make_arrow_table(
        "order_feed", [{"order_no": order, "net": net} for order, net in amounts]
    )
    orders = roll_up_orders(ORDER_FEED.typed(spark.createDataFrame(lines)))
    assert "net" not in orders.columns
    assert_rows(
        orders,
        [(2, 2, -3, 2)],
        "order_no",
        "order_no_plus",
        "sum_of_net",
        "count_of_matches",
    )


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", None]),
            st.integers(-9, 9),
            st.sampled_from([None, "x", "y"]),
        ),
        min_size=30,
    ),
    st.integers(1, 7),
)
def test_roll_up_is_independent_of_partitioning(spark, lines, num_partitions):
    expected = []
    for key in {key for key, _, _ in lines} - {None}:
        amounts, notes = zip(*[line[1:] for line in lines if line[0] == key])
        expected.append(
            (
                key,
                sum(amounts),
                len(amounts),
                amounts[0],
                next(filter(None, notes), None),
            )
        )
    rows = [
        (seq, key, Decimal(amount), note)
        for seq, (key, amount, note) in enumerate(lines)
    ]
    df = spark.createDataFrame(
        rows, "seq long, `Order #` string, net decimal, `% disc.` string"
    )
    assert_rows(
        roll_up(df.repartition(num_partitions), ["Order #"], "net", "total"), expected
    )
