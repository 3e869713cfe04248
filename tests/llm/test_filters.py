"""Decontamination, toxicity, quality rules and surrogates on small made-up corpora."""

import random
import re
from ipaddress import IPv6Address

import pytest

import corpus_pipeline
from retention_analytics.llm.decontamination import benchmark_matches
from retention_analytics.llm.quality import quality_verdicts, without_boilerplate
from retention_analytics.llm.surrogates import find_entities, surrogate_key, with_surrogates
from retention_analytics.llm.toxicity import learn_toxicity, score_toxicity

KEY = b"a key for tests"


@pytest.fixture(scope="module")
def sentence():
    rng = random.Random(11)
    words = ["".join(rng.choice("bcdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(2000)]
    return lambda n: " ".join(rng.choice(words) for _ in range(n))


def test_benchmark_items_are_found_with_edits(spark, odd_documents, sentence):
    item, other = sentence(40), sentence(40)
    edited = item[:50] + "X" + item[51:90] + item[92:150] + "yz" + item[150:]
    texts = [None, "", sentence(80), f"{sentence(30)} {item} {sentence(9)}", f"é {edited.upper()}", item[: len(item) // 2], item]
    benchmark = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "short")], "item_id long, text string")
    docs = odd_documents(texts)
    got = {r.doc_id: r for r in benchmark_matches(docs, benchmark).collect()}
    assert {(d, r.item_id) for d, r in got.items()} == {(3, 7), (4, 7), (6, 7)}
    assert texts[3].encode()[got[3].begin : got[3].end].decode() == item
    assert got[3].edits == 0 and 0 < got[4].edits <= 5
    assert (got[4].begin, got[4].end) == (3, 3 + len(edited))
    assert benchmark_matches(docs.limit(0), benchmark).collect() == []
    assert benchmark_matches(docs, benchmark.limit(0)).collect() == []


def test_toxic_stems_are_learnt_and_folded(spark, odd_documents, sentence):
    # Made-up insults: a stem with changing endings.
    texts = [sentence(60) for _ in range(300)]
    toxic = [i % 3 == 0 for i in range(300)]
    texts = [f"{t[:80]} zwox{t[3]} zwox{t[5]}, {t[80:]}" if x else t for t, x in zip(texts, toxic, strict=True)]
    labels = spark.createDataFrame([(i, int(x)) for i, x in enumerate(toxic)], "doc_id long, toxic int")
    model = learn_toxicity(odd_documents(texts), labels)
    new = [None, "", sentence(60), f"{sentence(30)} zwoxa", "ZWÖX0!", "you 1d1ot", "put it into the trash can", sentence(2000)]
    scores = {r.doc_id: r.score for r in score_toxicity(odd_documents(new), model).collect()}
    assert [scores[i] >= 0.3 for i in range(len(new))] == [False, False, False, True, True, True, False, False]


def test_quality_measures_and_boilerplate(odd_documents, sentence):
    footer = "all of this is said below every text"
    copied = "\n".join(sentence(12) for _ in range(6))
    texts = [f"{sentence(60)}\n{footer}" for _ in range(30)] + [copied] * 30
    texts += [None, "", "a b\na b\n \n \né #x", sentence(60) + " ###" * 9, f"{footer}\n" * 8 + sentence(5), "x y z " * 30]
    docs = odd_documents(texts)
    verdicts = quality_verdicts(docs)
    got = {r.doc_id: r for r in verdicts.collect()}

    def measures(r):
        return (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)

    assert measures(got[60]) == measures(got[61]) == (0, 0, 0, 0, 0)
    assert measures(got[62]) == (6, 7, 1, 1, 0)
    assert measures(got[65]) == (90, 90, 0, 0, 90)
    assert [got[i].kept for i in range(60, 66)] == [False] * 3 + [True] + [False] * 2
    assert [i for i, r in got.items() if r.too_many_symbols] == [62, 63]
    assert all(got[i].kept and got[i].n_boilerplate == 8 for i in range(30))
    assert all(got[i].kept and got[i].n_boilerplate == 0 for i in range(30, 60))
    kept = {r.doc_id: r for r in without_boilerplate(docs, verdicts).collect()}
    assert kept[3].text == texts[3].removesuffix(f"\n{footer}") and kept[40].text == copied
    assert set(kept) == set(range(60)) and kept[3].asDict().keys() == set(docs.columns)
    assert quality_verdicts(docs.limit(0)).collect() == []


def test_labelled_texts_that_begin_alike_all_count(odd_documents, sentence, spark):
    # Made-up insults below one header, and in texts of three words.
    header = sentence(20)
    for build in (lambda x: f"{header} {sentence(40)} {x}", lambda x: f"{sentence(1)} {sentence(1)} {x}"):
        texts = [build("zwoxa" if i % 3 == 0 else sentence(1)) for i in range(300)]
        labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
        assert any("zwox" in term for term in learn_toxicity(odd_documents(texts), labels).weights)


def test_copies_of_a_labelled_text_count_once(odd_documents, sentence, spark):
    copied = sentence(150).split(" ")
    texts = [sentence(60) for _ in range(200)]
    texts += [" ".join([*copied[:i], "edit", *copied[i + 1 :]]) for i in range(100)]
    labels = spark.createDataFrame([(i, int(i >= 200 or i % 20 == 0)) for i in range(300)], "doc_id long, toxic int")
    weights = learn_toxicity(odd_documents(texts), labels).weights
    assert not any(f" {w}".startswith(term) for term in weights for w in copied)


@pytest.mark.parametrize("share", [70, 80, 85, 90])
def test_template_pages_are_no_copies(odd_documents, sentence, share):
    template = "\n".join(sentence(10) for _ in range(share // 5))
    texts = [f"{template}\n{sentence(200 - 2 * share)}" for _ in range(100)]
    got = quality_verdicts(odd_documents(texts)).collect()
    assert {r.n_boilerplate for r in got} == {2 * share}
    assert {r.kept for r in got} == {share <= 70}


def test_copies_count_as_one_document(odd_documents, sentence):
    footer = sentence(8)
    copied = [sentence(12) for _ in range(20)]

    def near(i):
        lines = list(copied)
        lines[i % 20] = lines[i % 20].replace(" ", f" new{i} ", 1)
        return "\n".join([*lines, footer])

    # Different pages and more copies of one text, all with the same footer.
    texts = [f"{sentence(60)}\n{footer}" for _ in range(30)] + [near(i) for i in range(80)]
    got = quality_verdicts(odd_documents(texts)).collect()
    assert all(r.kept and r.n_boilerplate == 8 for r in got)
    got = quality_verdicts(odd_documents(texts[20:])).collect()
    assert all(r.kept and r.n_boilerplate == 0 for r in got)


def test_surrogates_keep_format_identity_and_difference(odd_documents):
    # Made-up people and numbers.
    texts = [
        "Write to Anna.K7@mail.example.com or call +1 (555) 010-2030, says Maria Keller.",
        "anna.k7@mail.example.com and MARIA; Maria Keller again; +1 555 010 2030.",
        'card 4111111111111111, host 10.20.30.40, password="Secr3tWord"',
        "In 2024, 12 of 1,000 were there. Nothing personal: 3.14159.",
        None,
        "",
    ]
    docs = odd_documents(texts)
    got = {r.doc_id: r for r in with_surrogates(docs, KEY).collect()}
    assert [got[i].n_entities for i in range(6)] == [3, 3, 3, 0, 0, 0]
    assert [got[i].text for i in (3, 4, 5)] == texts[3:]
    for i in range(3):
        for begin, end, _ in find_entities(texts[i]):
            assert texts[i][begin:end] not in got[i].text
    mail = re.search(r"\S+@\S+", got[0].text)[0]
    assert mail.lower() in got[1].text and mail.endswith(".com") and mail[0].isupper()
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", got[0].text)
    assert re.sub(r"\D", "", got[0].text.split("call")[1]) == re.sub(r"\D", "", got[1].text.split("again")[1])
    assert got[0].text.split("says ")[1][:-1] in got[1].text
    numbers = {surrogate_key(f"number:1555{n:06d}", KEY) for n in range(3000)}
    assert len(numbers) == 3000


def test_people_are_replaced_wherever_the_document_names_them(odd_documents):
    # Made-up people.
    texts = [
        "Wolfgang Schneider met Priya Raman. Schneider's car was late, so Priya left; Raman too.",
        "Ask Wolfgang Schneider or Jean-Pierre van der Berg, then John F. O'Neill. O'Neill knows.",
        "Anna Green drinks green tea. The Green Party does not. Schneider is a tailor.",
        "Zuzka Malá is here, and Malá stays.",
    ]
    more = {("female", "Latin"): ["Zuzka", "Anna"]}
    got = {r.doc_id: r for r in with_surrogates(odd_documents(texts), KEY, more).collect()}
    assert [got[i].n_entities for i in range(4)] == [5, 4, 1, 2]
    for i, names in enumerate(["Schneider Raman", "Schneider Berg Neill", "Anna", "Malá"]):
        assert not any(n in got[i].text for n in names.split())
    given, family = got[0].text.split(" met ")[0].split(" ")
    assert f". {family}'s car was late" in got[0].text and f"Ask {given} {family} or" in got[1].text
    assert re.search(r"or \w+-\w+ van der [A-Z]\w+, then \w+ [A-Z]\. (O|[A-Z])'([A-Z]\w+)\. \1'\2 knows\.$", got[1].text)
    assert got[2].text.endswith(" drinks green tea. The Green Party does not. Schneider is a tailor.")


def test_surrogates_that_are_somebody_else_move_on(odd_documents):
    first = "number:15550102030"
    taken = surrogate_key(first, KEY)
    texts = [f"call {e.split(':')[1]}" for e in (first, taken)]
    got = {r.doc_id: r.text for r in with_surrogates(odd_documents(texts), KEY).collect()}
    assert len({*got.values(), *texts}) == 4


def test_pipeline_stages_take_odd_and_empty_tables(spark, odd_documents, sentence, tmp_path):
    item = sentence(60)
    copy = sentence(90)
    texts = [copy, copy + " end", f"{sentence(60)} {item}", sentence(70) + " a.b1@mail.example.com", None, "", "short"]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for docs, left in ((odd_documents(texts), {0, 3}), (odd_documents([]), set())):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            columns, place = docs.columns, str(tmp_path / f"{len(left)}-{name}")
            stage(spark, docs, str(tmp_path)).write.parquet(place)
            docs = spark.read.parquet(place)
            assert docs.columns == columns
        assert {r.doc_id for r in docs.collect()} == left
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
        assert {r.doc_id for r in packed} == left


def test_dates_of_birth_streets_and_long_addresses(odd_documents):
    # All of this personal data is made up.
    texts = [
        "She was born on 12 March 1985. DOB: 1985-03-12, date of birth: March 12, 1985; born 31/31/1985",
        "Write to 14 Elm Tree Street, or to 14 ELM Tree Street; not 14 trees in a street.",
        "Hosts 2001:db8::8a2e:370:7334 and 2001:0db8:0000:0000:0000:8a2e:0370:7334 at 12:30:45 ran std::vector and a::b.",
        "The treaty of 12 March 1985 and version 1:2:3 stay.",
    ]
    got = {r.doc_id: (r.text, r.n_entities) for r in with_surrogates(odd_documents(texts), KEY).collect()}
    assert [got[i][1] for i in range(4)] == [3, 2, 2, 0]
    assert got[3][0] == texts[3]
    m = re.fullmatch(
        r"She was born on (\d+) ([A-Z][a-z]+) (\d{4})\. DOB: (\d{4})-\d\d-(\d\d), date of birth: (\w+) (\d+), (\d{4}); born 31/31/1985",
        got[0][0],
    )
    day, month, year, *others = m.groups()
    assert others == [year, day.zfill(2), month, day, year] and (day, month, year) != ("12", "March", "1985")
    m = re.fullmatch(r"Write to (1\d [A-Z][a-z]{2} [A-Z][a-z]{3}) Street, or to (.*) Street; not 14 trees in a street\.", got[1][0])
    assert m[1].lower() == m[2].lower() != "14 elm tree" and m[2].split()[1].isupper()
    short, long = re.fullmatch(r"Hosts (\S+) and (\S{39}) at 12:30:45 ran std::vector and a::b\.", got[2][0]).groups()
    assert IPv6Address(short) == IPv6Address(long) != IPv6Address("2001:db8::8a2e:370:7334") and "::" in short
