"""Small hand-checked drops and exports, from raw text to report lines and rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee.plans import commerce, ratings, reports
from marquee.sources import delimited, raw_text
from marquee.sources.tables import RAW_LINES

# A made-up ratings drop: a tie for top movie at five ratings, a line repeated across
# shards, two movies sharing a title, a repeated genre, an unrated movie, unknown
# movie, user and occupation ids, an unreported gender, both sides of each age bound,
# a UTC year boundary and a rounding tie (4.125).
DROP = {
    "movies.txt": """1,Alpha (1995),Action|Drama
2,Beta (1999),Drama
3,Gamma (2001),Comedy
4,Unrated (2005),Horror
10,Alpha (1995),Comedy|Comedy""",
    "users.txt": """1,M,18,1,ignored
2,F,19,2
3,M,35,2
4,F,36,3
5,M,50,3
6,X,51,9""",
    "occupation.txt": """1,Student
2,Engineer
3,Doctor
4,Artist""",
    "ratings_1.txt": """1,1,3.0,1577836799
2,1,5.0,1577836800
3,1,4.0,1577836800
4,1,4.5,1577836800
1,2,4.0,1577836799
2,2,4.0,1577836800
3,2,4.0,1577836800
1,3,5.0,1609459200""",
    "ratings_2.txt": """5,1,3.5,1609459200
6,2,4.0,1609459200
7,2,4.0,1609459200
1,3,5.0,1609459200
2,10,4.0,1609459200
4,10,4.0,1609459200
4,10,4.5,1609459200
6,10,4.0,1609459200
3,99,1.0,1609459200""",
}


@pytest.fixture(scope="module")
def drop(spark):
    rows = [(f"drop/{name}", i, line) for name, text in DROP.items()
            for i, line in enumerate(text.splitlines(), start=1)]
    raw = spark.createDataFrame(rows, RAW_LINES)
    return {
        "ratings": raw_text.load_rating_lines(raw).drop("path", "line_no"),
        "movies": raw_text.load_movie_lines(raw).drop("path", "line_no"),
        "users": raw_text.load_user_lines(raw).drop("path", "line_no"),
        "occupations": raw_text.load_occupation_lines(raw).drop("path", "line_no"),
    }


def _lines(df, layout, order):
    return [r.line for r in reports.report_lines(df, layout, order).orderBy("position").collect()]


def test_movie_report(drop):
    assert _lines(ratings.movie_rating_stats(drop["ratings"], drop["movies"]), "movie_rating_stats",
                  [F.col("movie_id")]) == [
        "Alpha (1995) AverageRating: 4.00 (TotalRatings: 5)",
        "Beta (1999) AverageRating: 4.00 (TotalRatings: 5)",
        "Gamma (2001) AverageRating: 5.00 (TotalRatings: 2)",
        "Alpha (1995) AverageRating: 4.12 (TotalRatings: 4)"]


def test_top_rated_tie_goes_to_smallest_id(drop):
    df = ratings.top_rated_movie(drop["ratings"], drop["movies"])
    assert _lines(df, "top_rated_movie", [F.col("movie_id")]) == [
        "Alpha (1995) is the highest rated movie with an average rating of 4.00 among movies with "
        "at least 5 ratings."]


def test_genre_report(drop):
    assert _lines(ratings.genre_rating_stats(drop["ratings"], drop["movies"]), "genre_rating_stats",
                  [F.col("genre")]) == [
        "Action - AverageRating 4.00 (TotalRatings 5)",
        "Comedy - AverageRating 4.30 (TotalRatings 10)",
        "Drama - AverageRating 4.00 (TotalRatings 10)"]


def test_gender_report(drop):
    df = ratings.movie_rating_by_gender(drop["ratings"], drop["users"], drop["movies"])
    assert _lines(df, "movie_rating_by_gender", [F.col("movie_id")]) == [
        "Alpha (1995) - Male_Avg: 3.50, Female_Avg: 4.75",
        "Beta (1999) - Male_Avg: 4.00, Female_Avg: 4.00",
        "Gamma (2001) - Male_Avg: 5.00, Female_Avg: 0.00",
        "Alpha (1995) - Male_Avg: 0.00, Female_Avg: 4.17"]


def test_age_group_report(drop):
    df = ratings.movie_rating_by_age_group(drop["ratings"], drop["users"], drop["movies"])
    assert [r.line for r in reports.age_group_report(df).orderBy("position").collect()] == [
        "Alpha (1995) - [0-18: 3.00, 18-35: 4.50, 35-50: 4.00, 50+: NA]",
        "Beta (1999) - [0-18: 4.00, 18-35: 4.00, 35-50: NA, 50+: 4.00]",
        "Gamma (2001) - [0-18: 5.00, 18-35: NA, 35-50: NA, 50+: NA]",
        "Alpha (1995) - [0-18: NA, 18-35: 4.00, 35-50: 4.25, 50+: 4.00]"]


def test_occupation_report_averages_the_rating(drop):
    df = ratings.occupation_rating_stats(drop["ratings"], drop["users"], drop["occupations"])
    assert _lines(df, "occupation_rating_stats", [F.col("occupation")]) == [
        "Doctor - TotalRatings: 4, AverageRating: 4.12",
        "Engineer - TotalRatings: 6, AverageRating: 3.67",
        "Student - TotalRatings: 4, AverageRating: 4.25"]


def test_yearly_report_in_utc(drop):
    assert _lines(ratings.yearly_rating_stats(drop["ratings"]), "yearly_rating_stats", [F.col("year")]) == [
        "2019 - TotalRatings: 2, AverageRating: 3.50",
        "2020 - TotalRatings: 5, AverageRating: 4.30",
        "2021 - TotalRatings: 10, AverageRating: 3.90"]


# A made-up shop export: null ids and group keys, a subscriber with two transaction
# ids, unknown customer and product ids, both edges of 2024, null price or freight,
# a quoted delimiter, a repeated review id, dirty scores and scores nobody gave.
EXPORT = {
    "buyers": """Customer_Trx_ID;Subscriber_ID;Customer_Country
c1;s1;Germany
c2;s1;Germany
c3;s2;France
c4;;
c5;s3;Spain""",
    "purchases": """Order_ID;Customer_Trx_ID;Order_Purchase_Timestamp
o1;c1;2023-12-31 23:59:59
o2;c2;2024-01-01 00:00:00
o3;c3;2024-12-31 23:59:59
o4;c4;2025-01-01 00:00:00
o5;c9;2024-01-15 12:00:00
o6;c1;
;c3;2024-06-01 00:00:00""",
    "order_lines": """Order_ID;Order_Item_ID;Product_ID;Seller_ID;Price;Freight_Value
o1;1;p1;v1;100.00;10.00
o2;1;p1;v1;20.00;2.50
o2;2;p2;v2;30.00;
o3;1;p2;v2;40.00;5.25
o3;2;p3;v3;7.00;1.00
o4;1;p1;v1;500.00;1.00
o5;1;p9;v3;9.00;1.00
o5;2;p4;v3;;3.00
o5;3;p1;v1;10.00;0.50""",
    "products": """Product_ID;Product_Category_Name
p1;toys
p2;"home;garden"
p3;
p4;books""",
    "reviews": """Review_ID;Review_Score
r1;5
r2;4.0
r3;4.00
r3;1
r4;4.5
r5;0
r6;6
r7;
r8;great
r9;05""",
}


@pytest.fixture(scope="module")
def export(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    paths = {}
    for name, text in EXPORT.items():
        paths[name] = os.path.join(folder, f"{name}.csv")
        with open(paths[name], "w") as f:
            f.write(text + "\n")
    tables = {n: delimited.read_delimited(spark, p) for n, p in paths.items()}
    tables["reviews"] = tables["reviews"].withColumn("order_id", F.lit(None).cast("string"))
    return paths, tables


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_shop_answers(export):
    _, t = export
    assert _rows(commerce.entity_totals(t["purchases"], t["buyers"], t["order_lines"])) == [(7, 4, 3)]
    assert _rows(commerce.orders_by_country(t["purchases"], t["buyers"])) == [
        ("Germany", 3), (None, 1), ("France", 1)]
    assert _rows(commerce.orders_by_year_month(t["purchases"])) == [
        (None, None, 1), (2023, 12, 1), (2024, 12, 1), (2024, 6, 0), (2024, 1, 2), (2025, 1, 1)]
    assert _rows(commerce.review_score_average(t["reviews"])) == [(3.5,)]
    assert _rows(commerce.review_score_histogram(t["reviews"])) == [(1, 1), (2, 0), (3, 0), (4, 2), (5, 1)]
    assert _rows(commerce.category_revenue(t["order_lines"], t["purchases"], t["products"], 2024)) == [
        ("home;garden", 45.25), ("toys", 33.0), (None, 8.0), ("books", None)]


def test_shop_catalog(spark, export):
    paths, _ = export
    cat = delimited.schema_catalog(spark, paths).collect()
    assert len(cat) == 16
    types = {r.column_name: r.data_type for r in cat}
    assert types["Order_Purchase_Timestamp"] == "timestamp"
    assert types["Order_Item_ID"] == "int"
    assert types["Price"] == types["Freight_Value"] == "double"
    assert sum(r.data_type == "string" for r in cat) == 12
