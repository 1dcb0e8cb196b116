"""What contexts teach each other.  All numbers are made up."""

from pyspark.sql import functions as F

from roomwatch.llm.personal_data import KINDS, find_personal_data


def learned(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"start": F.lit(1), "score": F.lit(1)})
    return {r.doc_id: [KINDS[s["rank"]] for s in r.learned] for r in find_personal_data(docs).collect() if r.learned}


def test_a_context_of_mixed_numbers_teaches_nothing(spark):
    phones = [f"the order number +1 323 555 9{i:03d}." for i in range(6)]
    orders = [f"the order number 7{i:05d}-{i}." for i in range(14)]
    assert learned(spark, phones + orders) == {}


def test_found_identifiers_teach_further_contexts(spark):
    texts = [f"please call me +1 323 555 9{i:03d} today." for i in range(30)]
    # Unusual forms behind the same words, which no pattern finds.
    texts += [f"please call me 323/555/8{i:03d} today." for i in range(6)]
    # The same numbers behind other words, which also precede one that occurs nowhere else.
    texts += [f"my direct line 323/555/8{i:03d} works." for i in range(6)] + ["my direct line 44/20/7946 works."]
    # Words that never precede a known number.
    texts += [f"article code 55/66/7{i:03d} sold out." for i in range(20)]
    assert learned(spark, texts) == {i: ["phone"] for i in range(30, 43)}
