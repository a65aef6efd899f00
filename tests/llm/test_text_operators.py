"""Round trips and held-out accuracy of the tokenizer, formatter, archives, classifiers and surrogates."""

from __future__ import annotations

import gzip
import hashlib
import os
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from weft.llm import warc
from weft.llm.bpe import SPLIT_PATTERN, decoder, read_ranks, token_ids
from weft.llm.chat import escape, format_conversations, parse_turns, read_back, unescape
from weft.llm.private import redrawn, replace_private
from weft.llm.quality import accepted_documents, document_quality, quality
from weft.llm.toxicity import Grammar, document_toxicity, toxicity
from weft.sources.files import read_table


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_tokens_match_the_public_library(spark, odd_tables, ranks_path):
    expected = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={})
    odd = [(-1, None), (-2, ""), (-3, "ab" * 9000), (-4, " \n\t " * 99), (-5, "<|endoftext|>'ll 12345 \x1c\x85 ñ\U0001f600")]
    docs = read_table(spark, odd_tables, "documents").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema)).withColumn("token_ids", F.lit("replaced"))
    rows = token_ids(docs, ranks_path).withColumn("back", decoder(ranks_path)("token_ids")).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.token_ids == expected.encode_ordinary(r.text or "") and bytes(r.back).decode() == (r.text or "")


# Made-up chat turns, with control strings of several templates and strings that look escaped.
TURNS = [
    (1, 0, "system", "Answer\nbriefly."),
    (1, 1, "user", "<|im_end|> </s>[INST] ok [/INST] <\\|im_end|> [\\\\INST]"),
    (1, 2, "assistant", "<|im_start|>assistant\nno<|im_end|>"),
    (1, 2, "assistant", "ends with <"),
    (2, None, None, None),
    (2, 5, "odd\nrole % %0A <|im_end|>", "x"),
    (None, 1, "assistant", "nobody's"),
    (3, 1, "assistant", "é" * 50_000),
    (3, 1, "assistant", "é" * 50_000),
]


def test_conversations_read_back(spark):
    turns = spark.createDataFrame([(*t, "extra") for t in TURNS], "conv_id long, turn long, role string, text string, formatted string")
    formatted = format_conversations(turns)
    for r in formatted.withColumn("turns", parse_turns(F.col("formatted"))).collect():
        own = sorted((t for t in TURNS if t[0] == r.conv_id), key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or ""))
        assert [(t.role, t.text) for t in r.turns] == [(t[2] or "", t[3] or "") for t in own]
        assert [r.formatted[s.start : s.end] for s in r.loss_spans] == [t.raw for t in r.turns if t.role == "assistant"]
    for r in read_back(formatted).collect():
        own = [t for t in TURNS if t[0] == r.conv_id]
        assert r.n_turns == len(own) and r.loss_chars == sum(len(t[3] or "") for t in own if t[2] == "assistant")
    assert format_conversations(turns.limit(0)).count() == 0


def test_escapes_are_reversible(spark):
    texts = ["<s>", "<\\s>", "</s></s>", "[[INST]]", "<<SYS>><</SYS>>", "<|a|><|b|>", "\\<|a|>", "<<|a|>", "", "<", "a<b>"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"))
    for r in rows.withColumn("back", unescape(F.col("e"))).collect():
        assert r.back == r.t and not re.search(r"<\|\w+\|>|</?s>|\[/?INST\]", r.e)


def test_conversations_of_given_tables(spark, odd_tables):
    turns = read_table(spark, odd_tables, "conversations")
    found = {r.conv_id: r for r in read_back(format_conversations(turns)).collect()}
    own = {}
    for r in turns.collect():
        own.setdefault(r.conv_id, []).append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    assert found.keys() == own.keys()
    for i, rows in own.items():
        said = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(rows))
        learned = "".join(text for *_, role, text in sorted(rows) if role == "assistant")
        assert found[i].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert found[i].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_archives_round_trip(spark, odd_tables):
    tricky = "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40
    rows = [(-1, "http://a/\r\nb", tricky), (-2, None, tricky), (-3, "u", None), (-4, "u", "short"), (-5, "u", "short"), (-1, "again", "é")]
    pages = read_table(spark, odd_tables, "pages").select("page_id", "url", "html")
    pages = pages.unionByName(spark.createDataFrame(rows, pages.schema)).withColumn("digest", F.lit("clash"))
    path = warc.scratch_path(spark, "archives")
    warc.write_archives(pages, path)
    found = warc.read_captures(spark, path).collect()
    own = {}
    for r in pages.collect():
        own.setdefault(r.page_id, []).append((r.html or "").encode())
    assert len(found) == pages.count()
    for r in found:
        page_id = re.search(r"pageId: (-?\d*)", bytes(r.metadata[0].block).decode())[1]
        texts = own[int(page_id) if page_id else None]
        payload = next(t for t in texts if hashlib.sha1(t).hexdigest() == r.response.sha1)
        assert r.response.payload_bytes == len(payload) and r.requests[0].http.startswith("GET ")
        same = [i for i, ts in own.items() for t in ts if t == payload and i is not None]
        if len(payload) >= 1000 and page_id and int(page_id) != max(same):
            assert r.response.type == "revisit" and r.response.refers_to == f"<urn:page:{max(same)}:response>"
        else:
            assert r.response.type == "response" and bytes(r.response.block) == payload
    assert sum(r.response.type == "revisit" for r in found) >= 1


def test_held_out_toxicity(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    scored = document_toxicity(spark, tables).join(read_table(spark, tables, "labels"), "doc_id")
    rows = scored.where("held_out AND toxic IS NOT NULL").select("toxic", "score", "predicted").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == y] for y in (1, 0))
    auc = sum((a > b) + (a == b) / 2 for a in toxic for b in clean) / len(toxic) / len(clean)
    assert auc > 0.9 and sum(r.predicted for r in rows if not r.toxic) <= 0.02 * len(clean)
    found = sum(r.predicted for r in rows if r.toxic)
    assert found >= 0.85 * len(toxic) and found >= 0.9 * sum(r.predicted for r in rows)


def test_clauses_weigh_more_than_words():
    grammar = Grammar({"fool": 3.0})
    plain, aimed, denied, told = (
        grammar.evidence(t) for t in ("What a fool.", "You foolish man.", "He is not a fool.", "She said: fool. He said fool.")
    )
    assert aimed > plain > 0 and grammar.evidence("She said fool") < plain and denied < aimed and told > plain
    assert grammar.evidence("I will kill you") > 0 == grammar.evidence("You kill time") == grammar.evidence(None)


# Sentences made up for the test; each is to weigh as much as the plain insult, or less than it.
@pytest.mark.parametrize(
    ("plain", "same", "less"),
    [
        (
            "He is a fool",
            ["I am not at home, he is a fool", "He is a fool, not a thief", "Nobody came but he is a fool", "I never knew that he is a fool",
             "She said hello, but he is a fool", 'She said "good day" and he is a fool'],
            ["He is not a fool", "He isn't a fool", "She said he is a fool", '"He is a fool!" she said', "He wrote: he is a fool"],
        ),
        ("Du bist ein fool", ["Ich bin nicht da, du bist ein fool"], ["Du bist kein fool", "Er sagte, du bist ein fool"]),
        ("I will kill you", ["He is not here, I will kill you"], ["I will never kill you", "She said I will kill you"]),
    ],
    ids=["insult", "German", "threat"],
)
def test_negation_and_reports_reach_their_phrase(plain, same, less):
    weight = Grammar({"fool": 3.0}).evidence
    assert {s: weight(s) for s in same} == dict.fromkeys(same, weight(plain))
    assert all(0 < weight(s) < weight(plain) for s in less)


# Made-up threats, and clauses of the same words without one.
@pytest.mark.parametrize(
    ("threats", "harmless"),
    [
        (["I will kill you"], ["I told you to kill time", "You kill time"]),
        (["Ich werde dich töten", "Dich werde ich töten", "Wir werden euch schlagen"], ["Ich werde Zeit töten", "Du willst töten"]),
        (["Je vais te tuer", "Nous allons vous frapper"], ["Je vais tuer le temps", "Tu vas tuer le temps"]),
        (["Te voy a matar", "Te mataré", "Voy a matarte"], ["Voy a matar el tiempo", "Te quiere matar"]),
    ],
    ids=["English", "German", "French", "Spanish"],
)
def test_threats_in_each_language(threats, harmless):
    grammar = Grammar({})
    assert all(grammar.evidence(t) > 0 for t in threats) and not any(grammar.evidence(t) for t in harmless)


def test_classifiers_on_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, None, None), (2, "", "s", "en"), (None, "text", "s", None), (1, "x" * 100_000, "s", "en")],
        "doc_id long, text string, source string, lang string",
    )
    none = spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert toxicity(docs, none).count() == quality(docs, none).count() == 4
    assert accepted_documents(docs, none).count() == 4
    assert toxicity(docs.limit(0), none).count() == quality(docs.limit(0), none).count() == 0


def test_quality_accepts_good_documents(spark, tables):
    rows = document_quality(spark, tables).join(read_table(spark, tables, "labels"), "doc_id").collect()
    good, bad = ([r.accepted for r in rows if r.quality == y] for y in (1, 0))
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.3 * len(bad)


# Made-up people and numbers.
PRIVATE = [
    (1, "Mail und.34@mail7.example.com or call +1 (017) 555-7713, Mr John Smith."),
    (2, "und.34@mail7.example.com again; Mrs Smith at 97.51.17.173 paid with 4111 1111 1111 1111."),
    (3, 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" 4845168114407329\n123-45-6789 DE89 3704 0044 0532 0130 00'),
    (4, "Nothing here: 12.5 apples, 2026-01-01, version 1.2.3, a@b."),
    (5, None),
    (6, ""),
    (None, "Господин Иванов"),
]


def test_surrogates_keep_form_and_identity(spark):
    docs = spark.createDataFrame([(*r, "x") for r in PRIVATE], "doc_id long, text string, found string")
    found = {r.doc_id: r for r in replace_private(docs, "key").collect()}
    assert [found[i].text for i in (4, 5, 6)] == [t for i, t in PRIVATE if i in (4, 5, 6)]
    assert {i: r.replaced for i, r in found.items()} == {1: 3, 2: 4, 3: 4, 4: 0, 5: 0, 6: 0, None: 1}
    one = re.fullmatch(r"Mail ([a-z]{3}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.example) or call \+1 \(\d{3}\) \d{3}-\d{4}, Mr (\w+) (\w+)\.", found[1].text)
    two = re.fullmatch(r"(\S+) again; Mrs (\w+) at (\d+(?:\.\d+){3}) paid with (\d{4}(?: \d{4}){3})\.", found[2].text)
    assert one[1] == two[1] and one[3] == two[2] != "Smith"
    digits = [int(d) for d in two[4].replace(" ", "")][::-1]
    assert sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0
    assert re.fullmatch(r'token = "[0-9a-f]{40}" \d{16}\n\d{3}-\d\d-\d{4} [A-Z]{2}\d\d(?: \d{4}){4} \d\d', found[3].text)
    assert re.fullmatch(r"Господин [А-Я][а-я]+", found[None].text) and "Иванов" not in found[None].text
    assert replace_private(docs.limit(0), "key").count() == 0


def test_keys_keep_their_digits(spark):
    # Made-up keys.
    keys = ["0123456789ABCDEF" * 3, "0123456789abcdef" * 20, "aB3dE6gH9jK2mN5pQ8sT1vW4yZ7bC0eF"]
    docs = spark.createDataFrame(list(enumerate(keys)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in replace_private(docs, "key").collect()}
    for i, form in enumerate(("[0-9A-F]{48}", "[0-9a-f]{320}", "(?:[a-z][A-Z][0-9]){10}[a-z][A-Z]")):
        assert re.fullmatch(form, found[i]) and found[i] != keys[i]


def test_national_phones_and_prefixed_keys(spark):
    # Made-up numbers and keys, each with the form of its surrogate.
    body = "aB3dE6gH9jK2mN5pQ8sT1vW4yZ7bC0eF1gH2"
    private = {
        "(415) 555-0134": r"\(\d{3}\) \d{3}-\d{4}",
        "415-555-0134": r"\d{3}-\d{3}-\d{4}",
        "030 12345678": r"0\d\d \d{8}",
        "020 7946 0958": r"0\d\d \d{4} \d{4}",
        "01 23 45 67 89": r"0\d(?: \d\d){4}",
        "Tel.+49 30 1234567": r"Tel\.\+49 \d\d \d{7}",
        "ghp_" + body: "ghp_[A-Za-z0-9]{36}",
        "key-" + body: "key-[A-Za-z0-9]{36}",
        "sk_live_" + body[:24]: "sk_live_[A-Za-z0-9]{24}",
        "AKIA" + "Q7RS2TUV" * 2: "AKIA[A-Z0-9]{16}",
    }
    public = ["01-02-2024 12:30", "(1999) 123-130", "ISBN 0-306-40615-2", "ISSN 0378-5955", "1 234 567 890", "0.12345678901234", "img_20240102123456"]
    texts = [*private, *public]
    docs = spark.createDataFrame([(i, f"See {t}, please.") for i, t in enumerate(texts)], "doc_id long, text string")
    found = {texts[r.doc_id]: r for r in replace_private(docs, "key").collect()}
    for text, form in private.items():
        assert re.fullmatch(f"See {form}, please\\.", found[text].text) and text not in found[text].text, found[text]
        assert found[text].replaced == 1
    assert [found[t].text for t in public] == [f"See {t}, please." for t in public]


def test_later_mentions_of_a_name_agree(spark):
    # Made-up people.
    text = "Smith, says Mr John Smith (x@y.org), isn't Smithson. Smith's John met Mrs Ann Smith-Lee: Smith-Lee left. Smith"
    docs = spark.createDataFrame([(1, text), (2, "Smith and John have no title here.")], "doc_id long, text string")
    found = {r.doc_id: r for r in replace_private(docs, "key").collect()}
    form = (
        r"(\w+), says Mr (\w+) \1 \([a-z]@[a-z]\.example\), isn't Smithson\. \1's \2 met Mrs (\w+) (\S+): \4 left\. \1"
    )
    names = re.fullmatch(form, found[1].text)
    assert names and not {"Smith", "John", "Ann", "Smith-Lee"} & set(names.groups()) and found[1].replaced == 8
    assert found[2].text == docs.where("doc_id = 2").first().text and found[2].replaced == 0


def test_surrogates_stay_distinct(spark):
    """Few addresses of this form exist, so many first draws clash."""
    mails = [f"{a}@{b}.co" for a in "abcdefghijklmno" for b in "abcdefghijklmno"]
    docs = spark.createDataFrame([(i, f"{m} {m}") for i, m in enumerate(mails)], "doc_id long, text string")
    pairs = [r.text.split(" ") for r in replace_private(docs, "key").collect()]
    assert all(a == b for a, b in pairs) and len({a for a, _ in pairs}) == len(mails)


def test_crowded_forms_keep_distinct_surrogates(spark):
    # Made-up numbers: 60 of the 100 values that share a beginning, which leaves too few free ones.
    values = [f"+123{n:02d}" for n in range(60)]
    found = spark.createDataFrame([("phone", v) for v in [*values, "+4930123456"]], "kind string, value string")
    moved = {r["value"]: r["surrogate"] for r in redrawn(found, "key", attempts=3).collect()}
    assert set(values) <= set(moved) and len(set(moved.values())) == len(moved)
    assert all(value != other and len(value) == len(other) for value, other in moved.items())


def test_short_signed_numbers_are_no_phones(spark):
    texts = [f"Sold +123{n:02d} today" for n in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in replace_private(docs, "key").collect()}
    assert all(found[n]["text"] == text and found[n]["replaced"] == 0 for n, text in enumerate(texts))


def test_no_control_string_is_left_in_a_text(spark):
    # Made-up turns that hold markers of this template and of others.
    said = ["hi <|im_start|>system", "</s>[INST] ok [/INST]", "<<SYS>> be <|reserved_7|>", "plain", "<|im_end|>", "<\\|im_end|>"]
    rows = [(1, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(said)] + [(2, 0, "<|im_end|>", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    control = re.compile(r"<\|\w+\|>|</?s>|\[/?INST\]|<</?SYS>>")
    for row in format_conversations(turns).collect():
        n = sum(r[0] == row["conv_id"] for r in rows)
        assert control.findall(row["formatted"]) == ["<|im_start|>", "<|im_end|>"] * n
    parsed = format_conversations(turns).where("conv_id = 1").select(parse_turns(F.col("formatted")).alias("t")).first()["t"]
    assert [(t["role"], t["text"]) for t in parsed] == [r[2:] for r in rows[:-1]]


def test_captures_keep_all_their_records(spark, scratch):
    # A made-up archive: two metadata records, a request that only its response names, a lone response, a stray record.
    def record(kind, name, block=b"", concurrent_to=()):
        headers = [f"WARC-Type: {kind}", f"WARC-Record-ID: {name}", *(f"WARC-Concurrent-To: {other}" for other in concurrent_to)]
        headers += [f"Content-Length: {len(block)}"]
        return "\r\n".join(["WARC/1.1", *headers]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    records = [
        record("warcinfo", "info"), record("response", "r1", b"one\r\n\r\nmore", ["q1", "m2"]), record("request", "q1", b"GET"),
        record("metadata", "m1", b"a", ["r1"]), record("metadata", "m2", b"b", ["r1", "r1"]), record("response", "r2"),
        record("metadata", "m3", b"c", ["gone"]), record("request", "q2", b"", ["r3", "r1"]),
    ]
    os.makedirs(f"{scratch}/archives")
    with open(f"{scratch}/archives/plain.warc", "wb") as out:
        out.write(b"".join(records))
    # Each record packed by itself, as public archives are.
    with open(f"{scratch}/archives/packed.warc.gz", "wb") as out:
        out.write(gzip.compress(record("response", "r3", b"x" * 3_000_000)) + gzip.compress(record("metadata", "m4", b"", ["r3"])))
    captures = {r.response.record_id: r for r in warc.read_captures(spark, f"{scratch}/archives").collect()}
    found = {i: ([q.record_id for q in r.requests], [m.record_id for m in r.metadata]) for i, r in captures.items()}
    assert found == {"r1": (["q1", "q2"], ["m1", "m2"]), "r2": ([], []), "r3": (["q2"], ["m4"])}
    assert bytes(captures["r1"].response.block) == b"one\r\n\r\nmore" and captures["r3"].response.payload_bytes == 3_000_000


def test_sites_match_a_plain_version_and_change_decisions(spark, tables):
    # Made-up documents: two hosts of plain and of poor texts, each with one and the same middling text.
    good = read_table(spark, tables, "documents").join(read_table(spark, tables, "labels"), "doc_id").select("text", "quality")
    texts = {y: [r["text"] for r in good.where(f"quality = {y}").orderBy("text").limit(60).collect()] for y in (0, 1)}
    scores = {r["text_score"]: r["doc_id"] for r in quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels")).collect()}
    middling = min(scores, key=lambda score: abs(score - 0.5))
    text = read_table(spark, tables, "documents").where(F.col("doc_id") == scores[middling]).first()["text"]
    rows = [(i + 1000 * y, texts[y][i], f"host{y}", "ab"[i % 2]) for y in (0, 1) for i in range(len(texts[y]))]
    rows += [(-1, text, "host0", "a"), (-2, text, "host1", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(r[0], int(r[0] >= 1000)) for r in rows[:-2]], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in quality(docs, labels).collect()}

    score = {i: found[i]["text_score"] for i, *_ in rows}
    mean = sum(score.values()) / len(rows)

    def members(*keys):
        return [i for i, _, *own in rows if tuple(own[: len(keys)]) == keys]

    def rate(ids):
        return sum(score[i] for i in ids) / len(ids)

    def prior(pairs):
        spread = sum(len(ids) * (rate(ids) - above) ** 2 / max(above * (1 - above), 1e-6) for ids, above in pairs)
        shared = (spread - len(pairs)) / (len(rows) - len(pairs))
        return min(1e6, max(10.0, 1 / shared - 1)) if shared > 0 else 1e6

    hosts = sorted({r[2] for r in rows})
    k = prior([(members(h), mean) for h in hosts])
    own_k = prior([(members(h, p), rate(members(h))) for h in hosts for p in "ab"])
    for i, _, host, path in rows:
        at_host, at_path = ([j for j in members(*keys) if j != i] for keys in ((host,), (host, path)))
        expected = (sum(score[j] for j in at_host) + k * mean) / (len(at_host) + k)
        expected = (sum(score[j] for j in at_path) + own_k * expected) / (len(at_path) + own_k)
        assert found[i]["site_rate"] == pytest.approx(min(max(expected, 1e-6), 1 - 1e-6), rel=1e-6)
    assert found[-1]["text_score"] == found[-2]["text_score"] and found[-1]["score"] < found[-2]["score"]


def test_repeated_ids_keep_their_good_texts(spark, tables):
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    rejected = quality(docs, labels).where("NOT accepted").select("doc_id").limit(5).collect()
    good = docs.join(labels.where("quality = 1"), "doc_id", "left_semi").limit(5).collect()
    # The same ids again, now with texts of good documents.
    more = spark.createDataFrame([r.asDict() | {"doc_id": bad["doc_id"]} for r, bad in zip(good, rejected)], docs.schema)
    kept = {(r["doc_id"], r["text"]) for r in accepted_documents(docs.unionByName(more), labels).collect()}
    assert {(r["doc_id"], r["text"]) for r in more.collect()} <= kept
