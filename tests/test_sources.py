"""Delimited exports read back exactly; inferred types are catalogued."""

from __future__ import annotations

import itertools
import os
import tempfile

from marquee.sources import delimited
from marquee.sources.files import EXPORTS, filled_values, load_files, table_rows
from marquee.sources.tables import PURCHASES, SCHEMAS, Tables, read_table


def test_declared_schema_round_trip(spark, data_root):
    base = os.path.join(data_root, "odd")
    df = read_table(spark, base, "purchases")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "purchases.csv")
    delimited.write_delimited(df, path)
    back = delimited.read_delimited(spark, path, schema=PURCHASES)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_inferred_catalog(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "reviews.csv")
    # A small made-up export: an id, a clean integer column and a dirty score column.
    with open(path, "w") as f:
        f.write("review_id;n;review_score\na;1;4\nb;2;4.0\nc;3;great\n")
    cat = delimited.schema_catalog(spark, {"reviews": path}).collect()
    assert [(r.ordinal, r.column_name, r.data_type) for r in cat] == [
        (1, "review_id", "string"), (2, "n", "int"), (3, "review_score", "string")]
    summary = delimited.load_commerce_csv(spark, {"reviews": path}).collect()
    assert summary[0].rows == 3 and summary[0].columns == 3
    declared = {"reviews": "review_id string, n int, review_score int"}
    typed = delimited.load_commerce_csv(spark, {"reviews": path}, schemas=declared).first()
    assert {v["column"]: v["values"] for v in typed["values"]} == {"review_id": 3, "n": 3, "review_score": 1}


def test_text_lines_are_numbered_across_splits(spark):
    from marquee.sources import raw_text

    folder = tempfile.mkdtemp(prefix="drop-")
    # A made-up ratings file: a byte-order mark with a header, carriage returns,
    # a blank line and enough lines to be read in several splits.
    body = ["﻿userId,movieId,rating,timestamp"]
    body += [f"{i},{i % 7},{(i % 10) / 2 + 0.5},{1600000000 + i}" + ("\r" if i % 97 == 0 else "")
             for i in range(1, 30001)]
    body[500] = ""
    with open(os.path.join(folder, "ratings_1.txt"), "w", newline="") as f:
        f.write("\n".join(body) + "\n")
    with open(os.path.join(folder, "users.txt"), "w", newline="") as f:
        f.write("1,M,18,1\n2,F,19,2\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        raw = raw_text.read_text_lines(spark, folder)
        got = {(os.path.basename(r.path), r.line_no): r.line for r in raw.collect()}
        parsed = raw_text.load_rating_lines(raw).count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {("ratings_1.txt", i): line for i, line in enumerate(body, start=1)}
    # The text reader drops a byte-order mark at the start of a file.
    want[("ratings_1.txt", 1)] = body[0].lstrip("﻿")
    want.update({("users.txt", 1): "1,M,18,1", ("users.txt", 2): "2,F,19,2"})
    assert got == want
    assert parsed == 30000 - 1


def test_quoted_movie_titles_keep_their_commas_when_asked(spark):
    from marquee.sources import raw_text
    from marquee.sources.tables import MOVIES

    folder = tempfile.mkdtemp(prefix="movies-")
    # Made-up movie lines: a quoted title with a comma, a plain one and a short line.
    with open(os.path.join(folder, "movies.txt"), "w") as f:
        f.write('7,"Night, The (1999)",Drama\n8,Day (2000),Comedy|Drama\n9\n')
    got = sorted(tuple(r) for r in raw_text.read_positional_csv(
        spark, folder, MOVIES).select("movie_id", "title", "genres").collect())
    assert got == [(7, "Night, The (1999)", "Drama"), (8, "Day (2000)", "Comedy|Drama"), (9, None, None)]
    plain = spark.createDataFrame([("d/movies.txt", 1, '7,"Night, The (1999)",Drama')],
                                  "path string, line_no long, line string")
    row = raw_text.load_movie_lines(plain).first()
    assert (row.title, row.genres) == ('"Night', ' The (1999)"')


def test_analyses_agree_over_exports_and_parquet(spark, data_root):
    from marquee.plans import commerce

    base = os.path.join(data_root, "odd")
    t = Tables(spark, base)
    folder = tempfile.mkdtemp(prefix="exports-")
    names = ["buyers", "purchases", "order_lines", "products", "reviews"]
    paths = {n: os.path.join(folder, f"{n}.csv") for n in names}
    for n in names:
        delimited.write_delimited(getattr(t, n), paths[n])
    e = delimited.read_exports(spark, paths, schemas=SCHEMAS)

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert rows(commerce.entity_totals(e["purchases"], e["buyers"], e["order_lines"])) == \
        rows(commerce.entity_totals(t.purchases, t.buyers, t.order_lines))
    assert rows(commerce.category_revenue(e["order_lines"], e["purchases"], e["products"])) == \
        rows(commerce.category_revenue(t.order_lines, t.purchases, t.products))
    assert rows(commerce.review_score_histogram(e["reviews"])) == rows(commerce.review_score_histogram(t.reviews))


def test_command_line_runs_a_job_and_writes_it(spark, data_root):
    from marquee.__main__ import job_names, main

    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "stats")
    assert "movie_rating_stats" in job_names()
    assert main(["movie_rating_stats", os.path.join(data_root, "sf0.001"), out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["movie_id", "title", "avg_rating", "total_ratings"]
    assert written.count() > 0


def test_files_become_tables_that_jobs_read(spark):
    from marquee import jobs

    folder = tempfile.mkdtemp(prefix="files-")
    # Made-up files: one rating in both shards, a header line and one bad line in each of two files.
    texts = {"ratings_1.txt": "userId,movieId,rating,timestamp\n1,10,4.0,1577836799\n2,10,3.0,1577836800\n",
             "ratings_2.txt": "1,10,4.0,1577836799\n", "movies.txt": "10,Alpha,Drama\nx,Beta,Drama\n",
             "users.txt": "1,F,30,1,00000\n2,M,40,1,00000\n", "occupation.txt": "1,writer\n"}
    texts |= {file: ";".join(SCHEMAS[name].names) + "\n" for name, file in EXPORTS.items()}
    texts["Order_Reviews.csv"] += "r1;o1;4\n"
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    out = os.path.join(folder, "tables")
    tables = load_files(spark, folder, out)
    rows = {r.table_name: r.rows for r in table_rows(tables).collect()}
    assert rows == {"ratings": 3, "movies": 1, "users": 2, "occupations": 1, "quarantine": 2, "buyers": 0,
                    "purchases": 0, "order_lines": 0, "products": 0, "reviews": 1}
    stats = jobs.movie_rating_stats(spark, out).collect()
    assert [(r.movie_id, r.title, r.total_ratings) for r in stats] == [(10, "Alpha", 3)]
    assert abs(stats[0].avg_rating - 11 / 3) < 1e-12


def test_texts_with_line_breaks_quotes_and_delimiters_come_back_unchanged(spark, tmp_path):
    bits = ["a", " ", ";", '"', "\\", "\n", "\r", "\t", "é", ""]
    texts = sorted({"".join(p) for p in itertools.product(bits, repeat=3)})
    rows = [(text, text[::-1]) for text in texts if text]
    table = spark.createDataFrame(rows, SCHEMAS["products"])
    delimited.write_delimited(table.repartition(3), f"{tmp_path}/products.csv")
    loaded = delimited.read_exports(spark, {"products": f"{tmp_path}/products.csv"}, schemas=SCHEMAS)
    assert sorted(tuple(r) for r in loaded["products"].collect()) == sorted(rows)
    odd = spark.createDataFrame([("x", None), ("", ""), (" ", None)], SCHEMAS["products"])
    assert [tuple(r) for r in filled_values({"products": odd, "none": odd.limit(0)}).collect()] == [
        ("products", "product_id", 3, 2), ("products", "product_category_name", 3, 0), ("none", "product_id", 0, 0), ("none", "product_category_name", 0, 0)]
