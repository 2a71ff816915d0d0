"""A shallow, rule-based English dependency parser using word lists and word order.

Each token gets a one-character part-of-speech (POS) tag. A sentence's tags form a string, which
regex rules rewrite from context into dependency tags: "She gave him books" goes from `seow` to
`SVIO`. A token's head is then the nearest verb, noun or preposition in its clause, at any
distance. This is a baseline that finds the subjects and objects of simple clauses; use a trained
parser for anything more complex.

The parser is a single expression of built-in functions, so it needs no shuffle and stays in the
JVM. The rules run once per sentence, skip modifier sequences of any length, and take linear time.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    contains,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from notesift.functions.columns import array_literal, let

RewriteRules = tuple[tuple[str, str], ...]

_WORD_CHAR = r"[\p{L}\p{N}\p{M}]"
_TOKEN_PATTERN = rf"(?i)n['’]t\b|['’](?:s|m|d|re|ve|ll)\b|{_WORD_CHAR}+(?!['’]t\b)|\S"

# Closed-class words, keyed by tag.
_WORD_LISTS = {
    "s": "i we he she they who",
    "y": "you it someone everyone nobody something",
    "o": "me us him them",
    "h": "her",
    "d": "the a an this these those my your his its our their another some any each every no",
    "m": "can cannot ca could will wo would shall should may might must do does did 'll 'd",
    "b": "am is are was were be been being 'm 're",
    "g": "has have had 've",
    "n": "not n't never",
    "r": "again already also always just now often so soon still then there too very",
    "q": "please kindly",
    "t": "to",
    "p": "about after at before by during for from in into of on over until with without",
    "c": "and or but",
    "k": "because that if whether while what when where why how which",
}

# Irregular past forms and their lemmas.
_IRREGULAR_VERB_PAIRS = """became:become began:begin bought:buy brought:bring came:come chose:choose did:do
    drove:drive felt:feel forgot:forget found:find gave:give given:give got:get had:have heard:hear
    kept:keep knew:know left:leave lost:lose made:make met:meet paid:pay quit:quit read:read
    reset:reset retook:retake said:say saw:see sent:send spent:spend spoke:speak taken:take
    thought:think told:tell took:take went:go withdrawn:withdraw withdrew:withdraw written:write
    wrote:write"""
IRREGULAR_LEMMAS = dict(pair.split(":") for pair in _IRREGULAR_VERB_PAIRS.split())

_TAG_BY_WORD = dict.fromkeys(IRREGULAR_LEMMAS, "e") | {
    word: tag for tag, words in _WORD_LISTS.items() for word in words.split()
}

# Tags inferred from spelling: punctuation, number, past form, '-ly' word, capitalized word.
_TAG_PATTERNS = {
    ".": r"^[.!?;]$",
    ",": r"^[^\p{L}\p{N}]\z",
    "9": r"^\p{N}+$",
    "e": r"^..+[^e]ed$|^[ou][ws]ed$",
    "l": r"^[a-z]{2,}[^p]ly$",
    "u": r"^\p{Lu}",
}

# POS rewrite rules, applied in order. V is an active verb, P a passive verb and B a copula;
# `w` is any other word and resolves to a noun (N) or a modifier.
_CLASS_RULES = (
    (r"h(?=[wuel])", "d"),
    (r"h", "o"),
    (r"(dw*+)l(?!e)", "$1w"),
    (r"de", "dw"),
    (r"l", "r"),
    (r"(b[rn]*+)e", "$1P"),
    (r"g(?=[rnsy]*+[eb])", "m"),
    (r"mw(?=w[do])", "mu"),
    (r"[eg]|([smq][rn]*+|mu)w", "$1V"),
    (r"([twuc]r*+)w(?=[doy])", "$1V"),
    (r"((?<![Vp])y|y[rn]++)w", "$1V"),
    (r"b(?=[rn]*+[PV])", "m"),
    (r"b", "B"),
    (r"t(?!r*+[VBm])", "p"),
    (r"([VB][rn]*+)w(?=[pt])|(B[rn]*+)w(?![wu])", "$1$2a"),
    (r"w(?![wu])", "N"),
    (r"u(?![wuN])", "U"),
)

# Rules that assign dependency tags to nouns and pronouns: passive subject (Z), object of a
# preposition (J), subject (S), indirect (I) and direct object (O). R is an adverb before its verb.
_MODIFIERS_PATTERN = r"(?:d[dwu9r]*+|[dwu9]*+)"
_RELATION_RULES = (
    (r"[NUsy](?=[mrn]++P)", "Z"),
    (rf"(p{_MODIFIERS_PATTERN})[NUoy]", "$1J"),
    (r"[NUsy](?=(?:,d?w*+N,)?[mrnq]*+[VB])|(?<=B)[sy]", "S"),
    (r"V[oyU](?=[dwN])", "VI"),
    (rf"(VI?{_MODIFIERS_PATTERN})[NUoy]", "$1O"),
    (r"(?:\G(?!^)|(?<![mrn])(?=[mrn]++[VPB]))([mn]*+)r", "$1R"),
)

# The one-character tags for each POS label and each dependency label.
_WORD_CLASSES = {
    "VERB": "VP",
    "AUX": "Bm",
    "NOUN": "N",
    "PROPN": "Uu",
    "PRON": "syo",
    "DET": "d",
    "ADJ": "wa",
    "ADV": "r",
    "ADP": "p",
    "PART": "tn",
    "CCONJ": "c",
    "SCONJ": "k",
    "INTJ": "q",
    "NUM": "9",
    "PUNCT": ".,",
}
_RELATIONS = {
    "conj": "VPB",
    "dep": "NUsyo",
    "nsubj": "S",
    "nsubjpass": "Z",
    "dobj": "O",
    "dative": "I",
    "pobj": "J",
    "prep": "p",
    "det": "d",
    "amod": "w",
    "compound": "u",
    "nummod": "9",
    "acomp": "a",
    "aux": "mt",
    "neg": "n",
    "advmod": "rR",
    "mark": "k",
    "intj": "q",
    "cc": "c",
    "punct": ".,",
}

# Suffix replacement rules for lemmatizing regular verbs.
_BEFORE_SILENT_E = (
    r"[cgvzu]|[^s]s|[^aeiou](?:[aiou][dkm]|[auo]t|[ai][nr]|u[lr])|[^aeiourl]l|^ow"
)
_VERB_SUFFIX_RULES = (
    (r"(?<=..)ie[sd]$", "y"),
    (rf"({_BEFORE_SILENT_E}|let|pon)ed$", "$1e"),
    (
        r"(?<=..)([bdgmnprt])\1ed$|(?<=.[^e])ed$|(?<=ss|sh|ch|x|o)es$|(?<=..[^siu])s$",
        "$1",
    ),
)

_VERBS, _LOOSE_NOUNS = "VPB", "NUsyo"
_BEFORE_ROOT = "|".join(f"^[^{tags}]*+(?=.)" for tags in (_VERBS, _LOOSE_NOUNS))

# Head attachment rules as (dependent tags, head tags, search direction). The first match wins.
_AHEAD, _BEHIND = 1, -1
_HEAD_SEARCHES = (
    ("SZmtnRkq", _VERBS, _AHEAD),
    ("dwu9", "NUSZIOJ", _AHEAD),
    ("J", "p", _BEHIND),
    (f"OIparc.,Sn{_VERBS}", _VERBS, _BEHIND),
)


def shallow_parse(text: Column) -> Column:
    """Parse text into tokens, each with its index, lemma, POS label, dependency label and head.

    Each clause, terminated by one of `.!?;`, forms a tree. Its `ROOT` is its first verb, falling
    back to its first noun with no other relation, then to its first token. Only a root is its own
    head, and tokens with no other head attach to the root.
    """
    return let(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), _parse)


def _parse(words: Column) -> Column:
    initial_tags = array_join(
        zip_with(words, transform(words, _normalize_word), _initial_tag), ""
    )

    def with_pos_tags(pos_tags: Column) -> Column:
        def with_dep_tags(dep_tags: Column) -> Column:
            return let(
                _token_features(pos_tags, dep_tags),
                lambda features: _build_tokens(words, features),
            )

        return let(_apply_rewrite_rules(pos_tags, _RELATION_RULES), with_dep_tags)

    return let(_apply_rewrite_rules(initial_tags, _CLASS_RULES), with_pos_tags)


def _token_features(pos_tags: Column, dep_tags: Column) -> Column:
    """Return arrays of each token's tags and its offsets to the root and to each candidate head.

    The tag string is split on the tags that end a search. Within each segment the offset
    decreases by one per token, so it can be generated as a sequence.
    """

    def compute_offsets(
        stop_tags: str, start_offset_fn: Callable[[Column], Column]
    ) -> Column:
        def segment_offsets(segment: Column) -> Column:
            start = start_offset_fn(segment)
            return sequence(start, start - length(segment), lit(-1))

        return flatten(transform(split(dep_tags, f"[{stop_tags}.]"), segment_offsets))

    def root_offset(clause: Column) -> Column:
        return length(regexp_extract(clause, _BEFORE_ROOT, 0))

    start_offset_fns = {_AHEAD: length, _BEHIND: lambda _: lit(-1)}
    return struct(
        split(pos_tags, "").alias("classes"),
        split(dep_tags, "").alias("relations"),
        compute_offsets("", root_offset).alias("to_root"),
        array(
            *(
                compute_offsets(head_tags, start_offset_fns[direction])
                for _, head_tags, direction in _HEAD_SEARCHES
            )
        ).alias("to"),
    )


def _build_tokens(words: Column, features: Column) -> Column:
    def build_token(word: Column, index: Column) -> Column:
        pos_tag = features["classes"][index]
        dep_tag = features["relations"][index]
        is_root = features["to_root"][index] == 0
        head = when(is_root, index)
        for rule_index, (dependent_tags, head_tags, _) in enumerate(_HEAD_SEARCHES):
            candidate_index = index + features["to"][rule_index][index]
            in_clause = _has_tag(get(features["relations"], candidate_index), head_tags)
            head = head.when(
                _has_tag(dep_tag, dependent_tags) & in_clause, candidate_index
            )
        lemma = (
            when(_has_tag(pos_tag, _WORD_CLASSES["VERB"]), _verb_lemma(lower(word)))
            .when(_has_tag(pos_tag, _WORD_CLASSES["PROPN"]), word)
            .otherwise(lower(word))
        )
        return struct(
            index.alias("i"),
            word.alias("text"),
            lemma.alias("lemma"),
            _tag_name(pos_tag, _WORD_CLASSES).alias("pos"),
            when(is_root, "ROOT")
            .otherwise(_tag_name(dep_tag, _RELATIONS))
            .alias("dep"),
            head.otherwise(index + features["to_root"][index]).alias("head"),
            _has_tag(pos_tag, _WORD_CLASSES["PUNCT"]).alias("is_punct"),
        )

    return transform(words, build_token)


def _normalize_word(word: Column) -> Column:
    return replace(lower(word), lit("’"), lit("'"))


def _initial_tag(word: Column, listed_form: Column) -> Column:
    # Fast path: most words start in lowercase and have neither suffix, so they skip all regexes.
    has_suffix = word.endswith("ed") | word.endswith("ly")
    spelling_tag = when(F.ascii(word).between(ord("a"), ord("z")) & ~has_suffix, "w")
    for tag, pattern in _TAG_PATTERNS.items():
        spelling_tag = spelling_tag.when(word.rlike(pattern), tag)
    return coalesce(_map_lookup(listed_form, _TAG_BY_WORD), spelling_tag.otherwise("w"))


def _verb_lemma(word: Column) -> Column:
    return coalesce(
        _map_lookup(word, IRREGULAR_LEMMAS),
        _apply_rewrite_rules(word, _VERB_SUFFIX_RULES),
    )


def _has_tag(tag: Column, allowed_tags: str) -> Column:
    return contains(lit(allowed_tags), tag)


def _tag_name(tag: Column, tags_by_name: Mapping[str, str]) -> Column:
    names = [name for name, tags in tags_by_name.items() for _ in tags]
    position = F.position(tag, lit("".join(tags_by_name.values())))
    return get(array_literal(names), position - 1)


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up `key`. Spark scans maps linearly, so entries are bucketed by first ASCII character."""
    buckets = [
        {k: v for k, v in mapping.items() if ord(k[0]) == code} for code in range(128)
    ]
    bucket = get(array_literal(buckets, "map<string, string>"), F.ascii(key))
    return try_element_at(bucket, key)


def _apply_rewrite_rules(text: Column, rules: RewriteRules) -> Column:
    return reduce(lambda acc, rule: regexp_replace(acc, *rule), rules, text)
