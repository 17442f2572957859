"""Language, toxicity and quality models on made-up texts, and their counts against plain ones."""

import random

from pyspark.sql import functions as F

from railreach.llm import language, quality, toxicity

SOUNDS = {"xx": "ka mi to ru ne".split(), "yy": "sch pfa lug ert ohn".split()}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choice(SOUNDS[lang]) for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_language(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang, 12), lang) for i in range(200) for lang in SOUNDS]
    model = language.fit(spark.createDataFrame(rows[:300] + [(0, None, "xx"), (0, "a", None)], "doc_id long, text string, lang string"))
    ask = spark.createDataFrame(rows[300:] + [(900, None, "xx"), (901, " 12 !", "xx"), (902, "", None)], "doc_id long, text string, score string")
    out = language.predict(ask.withColumnRenamed("score", "want").withColumn("score", F.lit("old")), model).collect()
    assert all(r.lang_pred == r.want and 0.9 < r.score <= 1 for r in out if r.doc_id < 900)
    assert {(r.lang_pred, r.score) for r in out if r.doc_id >= 900} == {("und", 0.0)}
    empty = language.fit(ask.limit(0).select("text", F.lit("xx").alias("lang")))
    assert {r.lang_pred for r in language.predict(ask.select("text"), empty).collect()} == {"und"}


def test_toxic_passages(spark):
    rng = random.Random(2)
    # 'grub' and 'zonk' stand for insults in these made-up texts.
    foul = lambda: f"{sentence(rng, 'xx', 60)} you grub zonk grub {sentence(rng, 'xx', rng.randint(1, 200))}"
    rows = [(foul(), 1) if i % 4 == 0 else (sentence(rng, "xx", 150), 0) for i in range(600)]
    model = toxicity.fit(spark.createDataFrame(rows[:400] + [(None, 1), ("a", None)], "text string, toxic int"))
    ask = spark.createDataFrame(rows[400:] + [(None, 0), ("", 0)], "text string, toxic int")
    out = toxicity.score(ask, model).collect()
    assert all((r.score >= toxicity.THRESHOLD) == (r.toxic == 1) for r in out)
    assert all(60 <= r.passages[0].first_word <= r.passages[0].end_word <= 65 for r in out if r.toxic)
    long = [sentence(rng, "xx", 40_000).split() for _ in range(2)]
    for at in range(200, 40_000, 400):  # a hundred insults, each too weak to count alone in so long a text
        long[0][at : at + 2] = ["grub", "zonk"]
    spread, clean = (r.score for r in toxicity.score(spark.createDataFrame([(" ".join(w),) for w in long], "text string"), model).orderBy(F.desc("score")).collect())
    assert spread > 0.9 and clean < 0.1


def plain_counts(text):
    words, lines = (text or "").split(), [x for x in (text or "").split("\n") if x.strip()]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    again = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again)


def test_quality_counts_and_guarantee(spark):
    rng = random.Random(3)
    texts = [None, "", "\n\n", "é é é é é é é", "a\nb\na\n a\na"] + ["".join(rng.choice(["a ", "b ", "c\n", "#", "é "]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    out = quality.with_counts(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [tuple(r[c] for c in quality.COUNTS) for r in out] == [plain_counts(r.text) for r in out]
    rows = [(i % 5 > 0, 100, 500, 30 if i % 5 == 0 else int(i % 997 == 1), 0, 0) for i in range(20_000)]
    counted = spark.createDataFrame(rows, "good boolean, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    counted = counted.withColumns({"quality": F.col("good").cast("int"), "lang": F.lit(None).cast("string")})
    judged = quality.with_verdict(counted, "lang", quality.cutoffs(counted, "lang"))
    shares = {r.good: r.kept for r in judged.groupBy("good").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[True] >= 1 - quality.RISK and shares[False] == 0
    assert quality.surely_below(0, 10, 0.01, 0.05) is False and quality.surely_below(0, 1000, 0.01, 0.05) is True
