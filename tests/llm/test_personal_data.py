"""Credentials of any length are found."""

import random

from notetopics.llm import personal_data


def test_long_credentials_are_masked(spark):
    random.seed(6)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    # made-up keys of no system; the last is long and starts with a hundred letters
    keys = ["".join(random.choices(signs, k=40)) + "7" for _ in range(60)]
    keys.append("Q" * 100 + "".join(random.choices(signs, k=1500)) + "7")
    rows = [(i, f'the private_key = "{k}" of part no-{i}-of-the-list-2020 here') for i, k in enumerate(keys)]
    out = personal_data.masked_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    text = {r.doc_id: r.text for r in out.collect()}
    assert text[0].startswith('the private_key = "<SECRET>" of part')
    assert text[60].startswith('the private_key = "<SECRET>" of part')
