import random
import re
import string

import corpus_pipeline
from strata.llm.secret_scan import find_secrets, fit_models, labelled_samples, redact, span_list

# All passwords, tokens and keys here are made up for the tests.
KEY = "AKIA" + "Q7Z2" * 4


def random_string(rng, n=32):
    return "".join(rng.choices(string.ascii_letters + string.digits, k=n))


def test_known_forms_and_random_strings_are_found(spark, odd_docs, no_docs):
    rng = random.Random(3)
    samples = [(random_string(rng), 1) for _ in range(300)] + [(w, 0) for w in re.findall(r"\w+", "customer_account_number invoice_line_total get_current_session read_parquet_files " * 30)]
    ratios = fit_models(spark.createDataFrame(samples, "value string, label int"))
    loose = random_string(rng)
    texts = [f'é😀 PassWord = "{"a1" * 6}" and {KEY}', f"see {loose} now", "get_customer_account_number_total_lines", "token=short, token: " + "0123456789abcdef", None, ""]
    rows = find_secrets(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), ratios).withColumn("list", span_list("secrets"))
    found = {r.id: r["list"] for r in rows.collect()}
    assert found == {0: "assign:3:27,access:33:53", 1: "random:4:36", 2: "", 3: "assign:13:36,hex:20:36", 4: "", 5: ""}
    clean = {r.id: r.text for r in redact(rows).collect()}
    assert clean[0] == 'é😀 [secret]" and [secret]' and clean[1] == "see [secret] now" and clean[3] == "token=short, [secret]" and clean[4] is None
    assert find_secrets(odd_docs, ratios).filter("size(secrets) > 0").count() == 0
    assert find_secrets(no_docs, ratios).count() == 0


def test_documents_give_samples_of_both_kinds(spark, no_docs):
    docs = spark.createDataFrame([(f"secret: {KEY}",), ("ordinary_identifier here",)], "text string")
    assert {(r.value, r.label) for r in labelled_samples(docs).collect()} == {(KEY, 1), ("ordinary_identifier", 0)}
    assert set(fit_models(labelled_samples(no_docs))) == {0.0}


def test_known_secrets_in_one_of_very_many_documents_are_learned_from(spark):
    rng = random.Random(5)
    known = " ".join(f"token={random_string(rng)}" for _ in range(300))
    loose = f"see {random_string(rng)} now"
    words = "Alpha_Bravo_Charlie_Delta_Echo_Foxtrot_Golf_Hotel_India_Juliett_Kilo_Lima_Mike_November_Oscar_Papa_Quebec_Romeo_Sierra_Tango_Uniform_Victor_Whiskey_Xray_Yankee_Zulu_jazz_0_1_2_3_4_5_6_7_8_9_"
    often = spark.range(200_000).selectExpr(f"concat('{words} ', id) AS text")
    docs = often.unionAll(spark.createDataFrame([(known,), (loose,)], "text string"))
    masked = corpus_pipeline.mask_secrets(spark, docs, "")
    assert masked.filter("text LIKE 'see %'").first()["text"] == "see [secret] now"


def test_very_many_secrets_in_one_text_match_a_plain_search(spark):
    rng = random.Random(7)
    words = [rng.choice([f"token={random_string(rng, 14)}", f"é {KEY}", f"{rng.getrandbits(80):x}", f"api_key: {rng.getrandbits(90):x}", "😀 plain", random_string(rng)]) for _ in range(3000)]
    text = " ".join(words)
    spans = [(m.start(), 0, m.end()) for m in re.finditer(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[1]) >= 12]
    spans += [(m.start(), rank, m.end()) for rank, form in ((1, "AKIA[A-Z0-9]{14,}"), (2, "[0-9a-f]{16,}")) for m in re.finditer(form, text)]
    loose = [(m.start(), 3, m.end()) for m in re.finditer("[A-Za-z0-9+/_-]{20,}", text) if not any(a < m.end() and m.start() < b for a, _, b in spans)]
    rows = find_secrets(spark.createDataFrame([(text,)], "text string"), [1.0] * 128 * 128)
    assert [(s["start"], s["rank"], s["end"]) for s in rows.first()["secrets"]] == sorted(spans + loose)
    marked, at = "", 0
    for start, _, end in sorted(spans + loose):
        marked += text[at:start] + "[secret]" if start >= at else ""
        at = max(at, end)
    assert redact(rows).first()["text"] == marked + text[at:]
