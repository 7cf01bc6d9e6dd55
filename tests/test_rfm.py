"""RFM scoring on hand-built people."""

from datetime import datetime, timedelta

from orderlens.operators import rfm

# Ten people covering all six segments; tied frequencies are split by id.
TEN = [
    ("c01", 1, 1, 10, 5, 1, 1, "New Customers"),
    ("c02", 300, 1, 20, 1, 1, 1, "Lost"),
    ("c03", 50, 1, 30, 3, 2, 2, "Potential Loyalists"),
    ("c04", 200, 1, 40, 2, 2, 2, "Lost"),
    ("c05", 60, 1, 50, 3, 3, 3, "Loyal Customers"),
    ("c06", 400, 1, 70, 1, 3, 4, "At Risk"),
    ("c07", 20, 1, 60, 4, 4, 3, "Loyal Customers"),
    ("c08", 100, 2, 80, 2, 4, 4, "At Risk"),
    ("c09", 30, 3, 90, 4, 5, 5, "Champions"),
    ("c10", 5, 4, 100, 5, 5, 5, "Champions"),
]


def test_ten_people_scores_and_segments(spark):
    metrics = spark.createDataFrame(
        [(c, r, f, float(m)) for c, r, f, m, *_ in TEN],
        "customer_unique_id string, Recency bigint, Frequency bigint, Monetary double",
    ).selectExpr("customer_unique_id", "Recency", "Frequency", "CAST(Monetary AS decimal(18,2)) AS Monetary")
    got = {r["customer_unique_id"]: r for r in rfm.score_rfm(metrics).collect()}
    for c, _, _, _, R, F_, M, seg in TEN:
        row = got[c]
        assert (row["R_Score"], row["F_Score"], row["M_Score"], row["Segment"]) == (R, F_, M, seg), c
        assert row["RFM_Score"] == f"{R}{F_}{M}"
        assert row["RFM_Total"] == R + F_ + M


def test_metrics_from_rows(spark):
    t0 = datetime(2018, 1, 1, 12)
    rows = spark.createDataFrame(
        [
            ("p1", "o1", t0, 10.0),
            ("p1", "o1", t0, 5.0),
            ("p1", "o2", t0 + timedelta(days=3, hours=6), 1.0),
            ("p2", "o3", t0 + timedelta(days=10), None),
        ],
        "customer_unique_id string, order_id string, order_purchase_timestamp timestamp_ntz, amount double",
    ).selectExpr("customer_unique_id", "order_id", "order_purchase_timestamp", "CAST(amount AS decimal(18,2)) AS amount")
    got = {r[0]: tuple(r[1:]) for r in rfm.rfm_metrics(rows).collect()}
    # Reference date: latest purchase (t0 + 10 days) plus one day.
    assert got["p1"][0] == 7 and got["p1"][1] == 2 and float(got["p1"][2]) == 16.0
    assert got["p2"][0] == 1 and got["p2"][1] == 1 and float(got["p2"][2]) == 0.0


def test_single_person_scores(spark):
    metrics = spark.createDataFrame(
        [("only", 3, 1, 10.0)], "customer_unique_id string, Recency bigint, Frequency bigint, Monetary double"
    ).selectExpr("customer_unique_id", "Recency", "Frequency", "CAST(Monetary AS decimal(18,2)) AS Monetary")
    row = rfm.score_rfm(metrics).first()
    assert (row["R_Score"], row["F_Score"], row["M_Score"]) == (5, 1, 1)


def test_summaries_fill_all_six_segments(spark):
    metrics = spark.createDataFrame(
        [(c, r, f, float(m)) for c, r, f, m, *_ in TEN[:3]],
        "customer_unique_id string, Recency bigint, Frequency bigint, Monetary double",
    ).selectExpr("customer_unique_id", "Recency", "Frequency", "CAST(Monetary AS decimal(18,2)) AS Monetary")
    scored = rfm.score_rfm(metrics)
    counts = [tuple(r) for r in rfm.segment_counts(scored).orderBy("display_order").collect()]
    assert [c[1] for c in counts] == [
        "Champions",
        "Loyal Customers",
        "Potential Loyalists",
        "New Customers",
        "At Risk",
        "Lost",
    ]
    assert sum(c[2] for c in counts) == 3
    report = rfm.segment_summary_report(scored).orderBy("display_order").collect()
    assert report[0]["customers"] is None and report[0]["monetary_text"] is None
    pivot = rfm.rfm_pivot(scored).orderBy("R_Score").collect()
    assert [r["R_Score"] for r in pivot] == [1, 2, 3, 4, 5]
