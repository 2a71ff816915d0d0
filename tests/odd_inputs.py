"""Small input tables that exercise edge cases. All data is synthetic."""

import itertools
import json
import math
import random

from notesift.rules.compose import either, every, make_leaf, neither, similar_to
from notesift.schemas import EMBEDDING_DIM, INTENTS, ROLES, SENTIMENTS, TOKEN
from tests.support import at, sentence

WORDS = "i cannot pay the tuition bill withdraw program laptop password owe exam loan é 谢谢".split()

TIMES = [
    at(time)
    for time in (
        "2022-05-31 23:59:59.999999",
        "2022-06-01",
        "2022-07-01",
        "2022-07-31 23:59:59",
        "2022-08-01",
        "2022-09-01",
        "2023-03-01",
        "2023-03-03",
        "2023-03-03 00:00:01",
        "2023-03-12 02:30",
        "2023-06-01",
        "2023-06-01 23:59:59.999999",
        "2023-06-02",
    )
]
ADDRESSES = [
    None,
    "",
    " a@example.edu",
    "A@MY.example.edu",
    "a@example.edu",
    "É@x.org",
    "é@x.org",
]
RAW_IDS = [
    None,
    "",
    "7",
    " 007\t",
    "+7",
    "-7",
    "7.0",
    "7x",
    "٧",
    "9223372036854775808",
    "1 2",
]
BODY_PARTS = [
    *WORDS,
    *"<p> </p> < > &amp; &lt;b&gt; &amp;lt; &nbsp; &#46; &bogus; & . ... ?! faq?id 3.5 。".split(),
    "<a\nhref='x'>",
    "\N{EM SPACE}\x1c\x85",
    "one two three four five six seven eight nine ten",
]
RULES = {
    "MONEY_TROUBLE": either(
        make_leaf("Lemma", "in", "pay, owe"), similar_to("pay tuition", 0.45)
    ),
    "NOT_ABOUT_MONEY": neither(
        make_leaf("Lemma", "in", "pay"), similar_to("Tuition bill!", 0.35)
    ),
    "ÉXAM_TALK": every(
        {"id": "Regex", "value": "exam|é"}, {"id": "Sentiment"}, {"id": "Source"}
    ),
    "UNUSUAL_SOURCE": every({"id": "Source", "operator": "not_in"}),
    "CALM_AND_OLD": every(
        make_leaf("Date", "before", "2023-03-01"),
        neither(
            make_leaf("Sentiment", "in", ["negative"]),
            make_leaf("Intent", "not_in", ["statement"]),
        ),
    ),
}


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, using low cardinality to produce ties and duplicates."""
    generator = _RandomRowGenerator(seed)
    choice = generator.choice
    keys = list(
        itertools.product(
            ["MENTOR", "EMAIL", "ENROLLMENT", "FAX"], "abcde", [0, 1, 2, 7]
        )
    )
    tables = {
        "people": [generator.person() for _ in range(30)],
        "emails": [generator.email() for _ in range(80)],
        "mentor_notes": [generator.note() for _ in range(80)],
        "enrollment_notes": [generator.note() for _ in range(80)],
        "parsed_sentences": [
            generator.sentence(*choice(keys)) | generator.outputs() for _ in range(80)
        ],
        "sentence_batch": [generator.sentence(*choice(keys[::2])) for _ in range(50)],
        "raw_intents": [generator.labelled() for _ in range(150)],
    }
    return {name: rows + rows[:5] for name, rows in tables.items()} | {
        "documents": [{"doc_id": n, "text": generator.body()} for n in range(30)],
        "sentence_history": [
            generator.sentence(*key) for key in generator.sample(keys, 60)
        ],
        "heldout_logits": [
            generator.heldout(n, epoch) for n in range(25) for epoch in (1, 2, 5)
        ],
        "word_vectors": [
            *(
                {"word": word, "embedding": _make_axis_vector(n)}
                for n, word in enumerate(WORDS)
            ),
            {"word": "one", "embedding": [1.0]},
            {"word": "two", "embedding": _make_axis_vector(0, math.nan)},
        ],
        "rulesets": [
            *(
                _make_ruleset(name, json.dumps(rule), True)
                for name, rule in RULES.items()
            ),
            _make_ruleset("broken draft", "{", False),
            _make_ruleset("EVERYTHING", json.dumps(every({"id": "Regex"})), False),
        ],
    }


def _make_axis_vector(axis: int, value: float | None = 1.0) -> list:
    return [value if n == axis else 0.0 for n in range(EMBEDDING_DIM)]


def _make_ruleset(name: str, expression: str, is_active: bool) -> dict:
    return {"id": name, "name": name, "expression": expression, "is_active": is_active}


class _RandomRowGenerator(random.Random):
    def some(self, items: list, max_size: int) -> list:
        return self.choices(items, k=self.randint(0, max_size))

    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.7 else self.choice(edge_cases)

    def text(self) -> str:
        return self.choice("  \xa0").join(
            self.some([*WORDS, "EXAM", "one", "two", "it's"], 7)
        )

    def body(self) -> str | None:
        return self.mostly(
            self.choice(["", " "]).join(self.some(BODY_PARTS, 60)), None, "", "<br>"
        )

    def time(self):
        return self.choice([*TIMES, None])

    def address(self) -> str | None:
        return self.mostly(f"p{self.randrange(90)}@example.org", *ADDRESSES)

    def person(self) -> dict:
        pidm = self.choice([None, *range(-3, 25)])
        return {"pidm": pidm, "email_1": self.address(), "email_6": self.address()}

    def email(self) -> dict:
        return {
            "id": self.choice("abcdefgh"),
            "created": self.time(),
            "html": self.body(),
            "incoming": self.choice([1, 1, 0, 2, None]),
            "sender": self.address(),
            "recipient": self.address(),
        }

    def note(self) -> dict:
        return {
            "id": self.choice("abcdefghijkl"),
            "created": self.time(),
            "modified": self.time(),
            "pidm": self.choice(RAW_IDS),
            "type": self.mostly("Call", None, "", "Mass Email", "mass email"),
            "text": self.body(),
        }

    def embedding(self) -> list | None:
        weights = [self.gauss(0.3, 1) for _ in WORDS]
        unit_vector = [w / math.hypot(*weights) for w in weights] + [0.0] * (
            EMBEDDING_DIM - len(WORDS)
        )
        invalid_values = [
            _make_axis_vector(200, value) for value in (None, math.nan, math.inf, 0.0)
        ]
        invalid_shapes = [None, [], unit_vector[:9], [*unit_vector, 0.0]]
        return self.mostly(
            unit_vector,
            *invalid_shapes,
            _make_axis_vector(2),
            _make_axis_vector(4, 3e38),
            *invalid_values,
        )

    def sentence(self, source: str, source_id: str, pos: int) -> dict:
        lemmas = ["pay", " owe", "owe", "Pay", "withdraw", "say", "fail", "", None]
        return sentence(
            source_id,
            pos,
            self.mostly(self.text(), "the exam"),
            source=source,
            createdatetime=self.choice(TIMES),
            pidm=self.choice([None, 1, 1, 2]),
            sentiment=self.choice([*SENTIMENTS, "Negative"]),
            intent_type=self.choice([*INTENTS, "statement", "greeting"]),
            embedding=self.embedding(),
            topics=self.some(["MONEY_TROUBLE", "RETIRED", "ÉXAM_TALK", None], 3),
            **{
                role: self.mostly(self.some(lemmas, 3), None, [], [], [])
                for role in ROLES
            },
        )

    def logits(self) -> list:
        valid = self.choices([0.0, -0.0, 1.5, 1.5, -2.0, 4000.0], k=5)
        invalid = [[first, *valid[1:]] for first in (None, math.nan, math.inf)]
        return self.mostly(valid, valid[:4], *invalid)

    def outputs(self) -> dict:
        labels = [*SENTIMENTS, "mixed", None]
        score_values = [0.25, 0.25, 0.5, -1.0, math.nan, None]
        scores = [
            {"label": label, "score": self.choice(score_values)}
            for label in self.some(labels, 7)
        ]
        return {
            "sentiment_scores": self.mostly(scores, None, [None, *scores]),
            "intent_logits": self.mostly(self.logits(), None),
            "tokens": self.mostly(
                list(map(self.token, range(self.randint(0, 30)))), None, [None]
            ),
        }

    def token(self, i: int) -> dict:
        dep = self.choice(
            ["nsubj", "nsubj", "dobj", "dative", "prep", "prep", "pobj", "aux", None]
        )
        pos_tag = self.mostly("VERB", "NOUN")
        head = self.randrange(-1, 5)
        fields = [i, f"Word{i}", f"lemma{i}", pos_tag, dep, head]
        return dict(zip(TOKEN.names, [*fields, self.mostly(False, True)], strict=True))

    def labelled(self) -> dict:
        intent = self.choice(INTENTS)
        return {
            "id": self.choice([None, "a", "b", "B"]),
            "intent_type": self.mostly(
                intent, None, f"{intent};request", f"{intent};", ";request"
            ),
            "sentence_text": self.mostly(self.text(), None, "", "Pay", "pay", "pay "),
        }

    def heldout(self, example_id: int, epoch: int) -> dict:
        return {
            "example_id": example_id,
            "epoch": epoch,
            "sentence_text": self.text(),
            "label": self.choice([*INTENTS[:epoch], "greeting"]),
            "logits": self.logits(),
        }
