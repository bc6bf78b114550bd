import math
import random
import re
from dataclasses import replace
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyworks.llm import transducers
from tallyworks.llm.toxicity import ToxicityModel, fit_toxicity_model
from tests.llm.corpus import documents, prose, with_clashing_columns, words
from tests.support import rows, table

GRAMMAR = transducers.build_abuse_grammar()

# Synthetic test sentences.
CLAUSES = {
    "You are an IDIOT.": (True, ["aimed insult"]),
    "What a stupid, worthless moron": (True, ["insults"]),
    "I’ll hurt you": (True, ["aimed threat"]),
    "Not bad; you idiot": (True, ["aimed insult"]),
    "Not that it matters much to a loser": (True, ["insult"]),
    "The moron said nothing": (True, ["insult"]),
    "You aren't stupid.": (False, ["aimed insult negated"]),
    "I will never hurt you": (False, ["aimed negated threat"]),
    "They said you were an “idiot”.": (False, ["aimed insult reported"]),
    "Kill the process. You will see why.": (False, ["violence"]),
    "If you do not pay I will kill you.": (True, ["aimed threat"]),
    "I told you I will kill you.": (True, ["aimed threat"]),
    "She said stop but I will hurt you": (True, ["aimed threat"]),
    "Ich werde dich töten": (True, ["aimed threat"]),
    "No, you idiot.": (True, ["aimed insult"]),
    "Nobody likes you, idiot.": (True, ["aimed insult"]),
    "You are not stupid, you are worthless": (True, ["aimed insults"]),
    "You are not stupid, pathetic or worthless": (False, ["aimed insults negated"]),
    "He said, “I will kill you”": (False, ["aimed reported threat"]),
    "I will kill the process for you.": (False, ["threat"]),
    "An idiotproof design": (False, []),
}


def labels(spark, records):
    return with_clashing_columns(table(spark, "doc_id long, toxic int", records))


def run_transducers_sequentially(clause):
    """Apply each transducer in sequence and return the clause's tags and weight."""
    symbols, weight = [*clause, transducers.END], 1.0
    for name in ("insult", "threat", "target", "negation", "reported_speech"):
        transducer = getattr(transducers, name)()
        state = transducer.start
        for i, symbol in enumerate(symbols):
            state, symbols[i], factor = transducer.arc(state, symbol)
            weight *= factor
    return symbols[-1], weight if symbols[-1] else 0


@given(st.lists(st.sampled_from(transducers.WORD_CLASSES), max_size=12))
def test_composed_grammar_matches_sequential_transducers(clause):
    (tags, weight), state = run_transducers_sequentially(clause), 0
    for word in clause:
        state = GRAMMAR.moves[state][transducers.ALPHABET.index(word)]
    assert set(GRAMMAR.patterns[GRAMMAR.outcomes[state]].split()) == tags
    assert GRAMMAR.weights[GRAMMAR.outcomes[state]] == pytest.approx(weight)


def test_document_scores_match_reference_implementation(spark):
    model, rng = ToxicityModel.untrained(), random.Random(3)
    model = replace(model, lexicon={**model.lexicon, "clod": "slight"})
    tokens = "I you not said but will kill IDIOT clod the of , , . ! ; ? \n".split(" ")
    texts = [" ".join(rng.choices(tokens, k=rng.randrange(60))) for _ in range(300)]

    def compute_reference_score(text):
        total = model.background
        length_norm = 1 + 2 ** len(words(text)).bit_length() / 500
        for clause in re.split(r"[.!?;\n]", text.lower()):
            symbols = [
                {**model.lexicon, ",": "pause"}.get(token, "other")
                for token in re.findall(r"\w+|,", clause)
            ]
            # Collapse consecutive commas into a single pause symbol.
            tags, weight = run_transducers_sequentially(
                [
                    curr
                    for prev, curr in pairwise(["", *symbols])
                    if not prev == curr == "pause"
                ]
            )
            total += weight / (length_norm if tags & {"slight", "slights"} else 1)
        return 1 - math.exp(-total)

    scores = dict(
        rows(model.score(documents(spark, enumerate(texts))), "doc_id", "score")
    )
    assert scores == pytest.approx(dict(enumerate(map(compute_reference_score, texts))))


def test_scoring_uses_clause_context(spark):
    scored = (
        ToxicityModel.untrained().score(documents(spark, enumerate(CLAUSES))).collect()
    )
    assert {row.text: (row.score >= 0.5, row.patterns) for row in scored} == CLAUSES


def test_learns_insults_without_overfitting_to_duplicate_documents(spark):
    texts = [
        f"{prose(n, 10, 300)} {'zorp' if n % 10 == 0 else 'zip'} {prose(-n, 10, 300)}"
        for n in range(400)
    ]
    texts += ["an innocent bystander and a zorp"] * 40
    labels_df = labels(
        spark, [(n, int("zorp" in text)) for n, text in enumerate(texts)]
    )
    model = fit_toxicity_model(documents(spark, enumerate(texts)), labels_df)
    assert model.lexicon.items() - ToxicityModel.untrained().lexicon.items() == {
        ("zorp", "insult")
    }
    assert model.background < 0.001
    with pytest.raises(ValueError, match="most_words"):
        fit_toxicity_model(documents(spark, enumerate(texts)), labels_df, most_words=0)


def test_ambiguous_word_flags_only_short_documents(spark):
    texts = [f"{prose(n, 10, 300)} clod {prose(-n, 10, 300)}" for n in range(60)]
    texts += [f"{prose(n, 5000, 300)} clod" for n in range(60, 70)] + [
        prose(n, 20, 300) for n in range(70, 400)
    ]
    docs = documents(spark, enumerate(texts))
    model = fit_toxicity_model(
        docs, labels(spark, [(n, int(n < 60)) for n in range(400)])
    )
    assert model.lexicon["clod"] == "slight"
    assert {
        doc_id
        for doc_id, score in rows(model.score(docs), "doc_id", "score")
        if score >= 0.5
    } == set(range(60))


def test_handles_edge_case_rows(spark):
    texts = [
        (1, None),
        (2, ""),
        (None, "idiot"),
        *[(3, "not")] * 2,
        (4, "moron"),
        (5, prose(5, 300_000) + " you scum"),
    ]
    docs = with_clashing_columns(documents(spark, texts, partitions=1))
    model = fit_toxicity_model(
        docs,
        labels(spark, [(1, 0), (2, None), (None, 1), (3, 0), (4, 0), (4, 1), (9, 1)]),
    )
    scores = rows(model.score(docs), "doc_id", "score")
    assert len(scores) == len(texts) and {
        doc_id for doc_id, score in scores if score >= 0.5
    } == {None, 4, 5}
    assert 0 < dict(scores)[1] == dict(scores)[2] == dict(scores)[3]


def test_empty_tables_leave_the_model_untrained(spark):
    model = fit_toxicity_model(documents(spark, []), labels(spark, []))
    assert (
        model == ToxicityModel.untrained()
        and model.score(documents(spark, [])).collect() == []
    )
