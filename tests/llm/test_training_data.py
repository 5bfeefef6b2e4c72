"""Training-data operators against plain restatements, on small rows made up for these tests."""

from __future__ import annotations

import json
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventide.llm import license_texts, packing, quality, token_files
from eventide.llm.decontamination import find_passages
from eventide.llm.licenses import find_licenses
from eventide.llm.main_text import extract_main_text, main_text
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.token_ids import TextEncoder, read_tokenizer, tokenizer_file
from eventide.llm.tool_calls import link_tool_calls
from eventide.llm.toxicity import fit_toxicity, score_toxicity

DOCS = "doc_id long, text string, key string, words string"  # the last two clash with inner names
VOCABULARY = [a + b for a in ("ba", "ko", "mi", "ru", "ste", "lan") for b in ("na", "do", "ple", "rk", "t", "vo", "sh")]


def prose(seed: int, words: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=words)


def docs_of(spark, texts: list[str | None]):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


ODD_TEXTS = [None, "", " \n\t", "One", "naïve café — «été»  x", "it's  DON'T\n\nstop…!! 12345 a　b", "ab " * 9000, "ab " * 9000]


def test_near_duplicates_match_brute_force(spark):
    base = [prose(i, 80) for i in range(12)]
    texts = [" ".join(b) for b in base] + [" ".join(b[:40] + ["edit"] + b[41:]) for b in base[:6]]
    texts += [" ".join([*b, "tail"]) for b in base[:4]] + [texts[0]] * 5 + ODD_TEXTS
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    rows = near_duplicates(docs_of(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(sets[i]), g, g == i) for i, g in enumerate(group)}
    assert near_duplicates(docs_of(spark, texts).limit(0)).count() == 0


def test_form_letters_lose_no_link(spark):
    """Invented letters that differ in five places: two are linked when two of their places agree."""
    rnd, form = random.Random(3), [f"w{i}" for i in range(200)]
    places = [[rnd.randrange(120) for _ in range(5)] for _ in range(900)]
    texts = []
    for own in places:
        letter = list(form)
        for k, value in enumerate(own):
            letter[20 + 40 * k] = f"slot{k}is{value}"
        texts.append(" ".join(letter))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sum(x == y for x, y in zip(places[a], places[b], strict=True)) >= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) < 0.8 * len(group)
    rows = near_duplicates(docs_of(spark, texts), percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(group))


def test_edits_of_one_text_are_found_through_it(spark):
    """Invented edits, each linked to the text that they come from and to no other edit."""
    text = [f"w{i}" for i in range(200)]
    texts = [" ".join(text)]
    for i in range(700):
        edit = list(text)
        for place in random.Random(i).sample(range(5, 195, 6), 3):
            edit[place] = f"edit{i}at{place}"
        texts.append(" ".join(edit))
    sets = [shingles(t) for t in texts]
    assert all(100 * len(sets[0] & s) >= 85 * len(sets[0] | s) for s in sets)
    assert all(100 * len(sets[1] & s) < 85 * len(sets[1] | s) for s in sets[2:])
    rows = near_duplicates(docs_of(spark, texts), percent=85).collect()
    assert {r["component_id"] for r in rows} == {0}


def test_benchmark_passages(spark):
    item = prose(50, 60)
    edited = item[:2] + ["other"] + item[3:]
    texts = [" ".join(prose(60, 90) + item + prose(61, 30)), " ".join(["a", *edited]), " ".join(prose(62, 200)), " ".join(item[:30]), *ODD_TEXTS]
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): (r["start"], r["n_words"]) for r in find_passages(docs_of(spark, texts), items).collect()}
    assert got == {(0, 7): (90, 60), (1, 7): (1, 60)}


def test_packing_and_token_files_hold_every_id(spark):
    texts = [*ODD_TEXTS, " ".join(prose(1, 3000))]
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    wanted = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    pieces = packing.pack_documents(docs_of(spark, texts), path).collect()
    found: dict[int, list[int]] = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] == len(found.setdefault(p["doc_id"], []))
        found[p["doc_id"]] += p["ids"]
    assert found == wanted
    sequences: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + len(p["ids"])
    assert all(n <= 1024 and n & n - 1 == 0 for n in sequences.values())
    with pytest.raises(ValueError):
        packing.pack_documents(docs_of(spark, texts), path, capacity=1000)

    from eventide.session import new_work_dir
    folder = new_work_dir(spark, "test")
    token_files.write_token_files(docs_of(spark, texts), folder, path, end_id=0)
    rows = token_files.with_checksums(token_files.read_token_files(spark, folder), "tokens").orderBy("doc_id").collect()
    assert [r["start"] for r in rows] == [sum(len(wanted[k]) for k in range(i)) for i in range(len(texts))]
    assert [r["ids_crc32"] for r in rows] == [zlib.crc32(np.array(wanted[i], "<u4").tobytes()) for i in range(len(texts))]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("normalized", [False, True])
def test_added_tokens_in_texts_stay_whole(name, normalized):
    # Made-up texts that name the tokenizers' own end marks, whole and split over two texts.
    texts = ["one<|endoftext|>two", "a <|endoftext|><|endoftext|> b.", "<|endoftext|>", "x <|endof", "text|> y", "<|startoftext|>it's",
             "<|ENDOFTEXT|> <|end oftext|>", None, *ODD_TEXTS[:6]]
    definition = json.loads(read_tokenizer(tokenizer_file(name)))
    for token in definition["added_tokens"]:
        token["normalized"] = normalized
    definition = json.dumps(definition)
    tokenizer = Tokenizer.from_str(definition)
    got = [ids[a:b].tolist() for _, offsets, ids in TextEncoder(definition, 7).blocks(pa.array(texts)) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    assert got == [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 7] for t in texts]


def test_quality_counts(spark):
    texts = [" ".join(prose(3, 60)), "a b c d e f a b c d e f", "x\ny\nx\n\n \nx", *ODD_TEXTS]
    for r in quality.judge_quality(docs_of(spark, texts)).collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        again = {x for x in set(runs) if runs.count(x) > 1} if len(runs) < 500 else set(runs)
        covered = {i + k for i, x in enumerate(runs) if x in again for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert quality.judge_quality(docs_of(spark, texts)).where("kept").count() == 1


def test_quality_keeps_prose_in_scripts_without_case(spark):
    texts = ["خرج الأطفال إلى الحديقة في الصباح ثم عادوا إلى البيت قبل المساء مع والدهم",
             "הילדים יצאו אל הגן בבוקר ואחר כך חזרו הביתה לפני הערב יחד עם אבא",
             "बच्चे सुबह बगीचे में गए और शाम होने से पहले अपने पिता के साथ घर लौट आए",
             "아이들은 아침에 정원으로 나갔다가 저녁이 되기 전에 아버지와 함께 조용히 집으로 돌아왔다",
             "孩子们早上去了花园，傍晚之前和父亲一起安静地回到了家里。晚饭以后，他们读了一本关于大海的书。",
             "เด็กๆออกไปที่สวนในตอนเช้าแล้วกลับบ้านพร้อมกับพ่อก่อนที่จะถึงตอนเย็น",
             " ".join(str(137 * i) for i in range(1, 30)), "短い文"]
    rows = quality.judge_quality(docs_of(spark, texts), base=quality.BASE_RULES_ANY_SCRIPT).orderBy("doc_id").collect()
    assert [r["kept"] for r in rows] == [True] * 6 + [False] * 2
    rows = quality.judge_quality(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [r["base_failed"] for r in rows] == [r["n_words"] < 10 for r in rows]


def test_toxicity_finds_disguised_words(spark):
    rows = []
    for i in range(400):  # "grobnak" is an invented insult
        words = prose(1000 + i, 40)
        rows.append((" ".join(words + (["grobnak"] if i % 5 == 0 else [])), int(i % 5 == 0)))
    model = fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    texts = [" ".join([*prose(5, 30), w]) for w in ("grobnak", "gro*bnak", "lando")] + ODD_TEXTS
    scores = [r["score"] for r in score_toxicity(docs_of(spark, texts), model).orderBy("doc_id").collect()]
    assert scores[0] > 0.7 and scores[1] > 10 * max(scores[2:])  # only the plain form was learned from


def test_toxicity_survives_quotations_and_wrong_labels(spark):
    rows = []
    for i in range(400):  # "grobnak" is an invented insult; four texts with it are labelled clean
        words = [a + b for a, b in zip(prose(1000 + i, 40), prose(2000 + i, 40), strict=True)]
        rows.append((" ".join(words + (["grobnak"] if i % 5 == 0 else [])), int(i % 5 == 0 and i % 100 > 0)))
    model = fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    texts = [" ".join([*prose(5, 30), w]) for w in ("grobnak", "lando")]
    scores = [r["score"] for r in score_toxicity(docs_of(spark, texts), model).orderBy("doc_id").collect()]
    assert scores[0] > 0.7 > 0.1 > scores[1]


def test_licences_and_inheritance(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.py", "code"), (3, "a/y.py", "# Licensed under the Apache License, Version 2.0\ncode"),
             (4, "z/x.py", "nothing"), (5, None, None), (6, "a/b/LICENSE", "Licensed under CC BY-NC 4.0.")]
    got = {r["doc_id"]: (r["license"], r["origin"], r["directory"]) for r in find_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert got == {1: ("MIT", "own", None), 2: ("CC-BY-NC-4.0", "inherited", "a/b/"), 3: ("Apache-2.0", "own", None),
                   4: (None, None, None), 5: (None, None, None), 6: ("CC-BY-NC-4.0", "own", None)}


def test_whole_licence_files_and_close_relatives(spark):
    """Licence texts without a title, under invented copyright lines, and licences that share most of their words."""
    holder = "Copyright (c) 2020 Jo Example\nAll rights reserved.\n\n"
    bsd2 = f"{license_texts.BSD_CONDITIONS}\n\n{license_texts.BSD_DISCLAIMER}"
    gnu = ("This program is free software; you can redistribute it and/or modify\n{0} it under the terms of the GNU {1} License\n{0} as published by "
           "the Free Software Foundation; version {2} of the License.\n")
    texts = {
        "MIT": holder + license_texts.MIT, "ISC": f"{holder}{license_texts.ISC_GRANT}{license_texts.ISC_CONDITION}.\n\n{license_texts.ISC_DISCLAIMER}",
        "BSD-2-Clause": holder + bsd2, "BSD-3-Clause": holder + bsd2.replace("\n\n", f"\n\n{license_texts.BSD_NO_ENDORSEMENT}\n\n"),
        "GPL-2.0": "#!/bin/sh\n#\n# " + gnu.format("#", "General Public", 2) + "#\nls",
        "AGPL-3.0": "/*\n *\n * " + gnu.format(" *", "Affero General Public", 3) + " */\nint x;",
        "LGPL-2.1": "                  GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 2.1, February 1999\n\n Everyone is permitted to copy",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "CC-BY-4.0": "Text under CC BY 4.0", "none": "word " * 50_000 + "\n" + " ".join(prose(7, 20_000)), "fragment": "Nd.\nMit.", "empty": ""}
    files = spark.createDataFrame([(i, f"d{i}/x", t, "a", "b") for i, t in enumerate(texts.values())], "doc_id long, path string, text string, key string, license string")
    rows = find_licenses(files).orderBy("doc_id").collect()
    assert [r["license"] for r in rows] == [*list(texts)[:-3], None, None, None]
    assert find_licenses(files.limit(0)).count() == 0


def test_main_text_leaves_the_template_out(spark):
    # Invented pages: the notice has no telling label, so only the alignment can find it.
    page = "<body><nav>menu {0}</nav><div>Part of the Example network</div><div class=text><p>Story {0} &amp; more<p>{1}</div><footer>{0}</footer>"
    rows = [(i, "http://h.example/x", page.format(i, " ".join(prose(i, 50)))) for i in range(6)] + [(9, None, None), (10, "http://h.example/", "")]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i} & more\n{' '.join(prose(i, 50))}" for i in range(6)} | {9: "", 10: ""}
    assert main_text("<article><h1>A\n b</h1><p>c<br>d<div class='comments'>no</div><script>x</script></article><p>out") == "A b\nc d"


@pytest.mark.parametrize("html,text", [
    ("<p>one <b>two</b> three <a href=x>four</a>.<p>five", "one two three four.\nfive"),
    ("<article><section id='related-work'><p>Earlier studies</p></section><div class='ad-box'>Buy</div></article>", "Earlier studies"),
    ("<article><div class='search-results-study'>kept</div><p>an <span class='alert'>urgent</span> call</p></article>", "kept\nan urgent call"),
    ("<body><form action=/><h1>Title</h1><p>Text</p><div class='comment-list'>no</div></form></body>", "Title\nText"),
    ("<form><input><label>Name</label></form><p>Text</p>", "Text"),
    ('<p>see <a href="x>here</a> now</p>', "see here now"),
])
def test_main_text_of_odd_pages(html, text):  # made-up pages
    assert main_text(html) == text


def test_tool_calls_are_linked_and_checked(spark):
    # A made-up chat whose first result arrives before its call.
    call = lambda i, a: (i, "find", a)
    rows = [("c", 1, "tool", "early", None, "k1"), ("c", 2, "assistant", None, [call("k1", '{"q": "x", "n": 2}'), call("k2", '{"n": "two"}')], None),
            ("c", 3, "user", "hi", None, None), ("c", 4, "tool", "late", None, "k2"), ("c", 5, "tool", "again", None, "k2"), ("c", 6, "tool", "lost", None, "k9")]
    messages = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    tools = spark.createDataFrame([("find", [("q", "string", True), ("n", "integer", False)])], "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    got = link_tool_calls(messages, tools).orderBy("after_turn", "step", "turn").collect()
    assert [(r["turn"], r["status"]) for r in got] == [(2, "linked"), (1, "linked"), (4, "linked"), (5, "repeated"), (3, None), (6, "no_call")]
    assert got[0]["faults"] == ["missing q", "mistyped n"]
    message = json.loads(got[0]["message"])
    assert message["tool_calls"][0] == {"arguments": '{"n":2,"q":"x"}', "id": "k1", "name": "find"}
