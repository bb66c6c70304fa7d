"""Generate labelled training data by inserting synthetic PII into text from an unlabelled corpus.

Context words, surnames and name-like headings are sampled from the documents. Cues appear at
varying distances, on either side of a value, and may conflict. Values can also appear in lists.

Each value is generated randomly from a mask, in which ``#`` is a digit, ``%`` a non-zero digit,
``&`` a hexadecimal digit, ``^`` an uppercase letter, ``_`` a lowercase letter, ``!`` a valid Luhn
check digit, ``~`` an invalid one, ``??`` the IBAN check digits, ``$`` a given name, ``<`` a month,
``>`` a street suffix, ``=`` a place or organisation word, and ``*`` a word from the document.
"""

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import personal_words
from shelfcast.llm.expressions import let, text_or_empty, with_struct_fields
from shelfcast.llm.personal_candidates import (
    extract_digits,
    iban_remainder,
    luhn_remainder,
)
from shelfcast.llm.personal_words import CUES, NON_PERSONAL_CUES, TITLES, UNITS
from shelfcast.runtime import checkpoint

N_EXAMPLES = 16_000
N_PASSAGES = 2_000
PASSAGE_CHARS = 400
WORD_LISTS = {
    "$": personal_words.GIVEN_NAMES,
    "<": personal_words.MONTHS,
    ">": personal_words.STREET_SUFFIXES,
    "=": personal_words.NON_PERSONAL_WORDS,
}
MASK_ALPHABETS = {
    "#": "0123456789",
    "%": "123456789",
    "&": "0123456789abcdef",
    "^": "ABCDEFGHJKLMNPRSTVW",
    "_": "aaeeiioulmnrstdkv",
}


class KindTemplate(NamedTuple):
    """Value masks for one kind of PII. Here and below, alternatives are separated by ``|``.

    A ``clear`` mask is personal data unless a non-personal cue precedes it. A ``vague`` mask is
    personal data only near one of the kind's cues.
    """

    clear: str
    vague: str


KIND_TEMPLATES = {
    "spelled_email": KindTemplate(
        "_____ at ______ dot com|____.___ [at] _____ [dot] ___|______(at)_____.__"
        "|____## AT ___ DOT ____ DOT org|___[at]________.net|_____ @ _____.com|____ at ___ dot __",
        "_____ at ______.___|__ at ___.______.com",
    ),
    "ipv6": KindTemplate(
        "2&&&:&&&&:&&&&:&&&:&&&&:&&&&:&&&:&&&&|2&&&:&&&::&&&&:&&&|fe80::&&&:&&&&:&&&&:&&&&"
        "|2&&&:&&&::%",
        "",
    ),
    "card_number": KindTemplate(
        "4###.####.####.###!|%###-####-####-###~|#### #### #### ###~|###############~",
        "4###########!|4### ##### ###!|3### ###### ####~|3#############~|6#################~",
    ),
    "local_phone": KindTemplate(
        "(2##) %##-####|4##-%##-####|6##.%##.####|7## %## ####|1-8##-%##-####|0% ## ## ## ##"
        "|(0%#) #### ####|0%# #### ####|0%### ######|0%## ### ####|0%#-####-####|0%## #######"
        "|0%## ### ###|0%# ########",
        "%#########|%##-####|%## ####|%## ### ###|%## ## ## ##|0%#########|%### ####|%#### #####",
    ),
    "national_id": KindTemplate(
        "%##-##-####", "%########|%## ## ####|^########|^^ ## ## ## ^|%#######^"
    ),
    "iban": KindTemplate(
        "DE?? #### #### #### #### ##|FR??#######################|GB?? ^^^^ #### #### #### ##"
        "|NL??^^^^##########|ES?? #### #### #### #### ####",
        "",
    ),
    "bank_account": KindTemplate("", "########|%########|00########|############"),
    "birth_date": KindTemplate(
        "",
        "1#.0%.19##|0%/2#/19##|19##-0%-1#|%/%/##|200#-1%-0%|1# < 19##|March %, 19##|%th < 200#",
    ),
    "street_address": KindTemplate(
        "%# * >|%### * * >|%##^ * >|% * >|%# rue de la *|^_____straße %#|Calle * %#|^___weg %",
        "%## * *",
    ),
}
# Values that are never personal data, regardless of nearby cues.
HARD_NEGATIVE_MASKS = (
    "1#:3#:4#|%:0#:1#|%.#.##|% ### ### ###|%# ### ###|19##-20##|978-%-###-#####-#|^^##########^^"
    "|%#.######|%# %# %# %# %# %# %# %#|^^## #### #### ####|17###########|%#####-##|%##.###.###"
    "|0%.1#.20##|20##-0%-2#"
)
PREFIX_TEMPLATES = "|* * * |* * * * * * |* *. |* * *, |* * (|* * *: |* *\n"
NEAR_CONNECTORS = " |: | is | - |, |:\n| * "
FAR_CONNECTORS = " * | * * | * *: | * * * | * * * * | * * * * * "
SUFFIX_TEMPLATES = "|.| * * *.|, * *|) * *|\n* *|. * * *| * * * * *"
LIST_SEPARATORS = ", | or | and | / "
LIST_INTERVAL = 8


class ExampleCase(NamedTuple):
    """Template for a positive example of ``kind``, or a negative example if ``kind`` is None."""

    kind: str | None
    mask: str
    cue: str = ""
    link: str = ""
    opening: str = PREFIX_TEMPLATES
    tail: str = SUFFIX_TEMPLATES


def _format_choices(template: str, choices: str) -> str:
    return "|".join(template.format(choice) for choice in choices.split("|"))


def _build_cases() -> list[ExampleCase]:
    names = "$ *|$ *|$ ^. *|$ * *"
    headings = "* *|* *|* * *"
    places = "* =|$ * =|= =|* * =|$ ="
    cases = [
        *[ExampleCase(None, HARD_NEGATIVE_MASKS)] * 4,
        ExampleCase(
            None,
            "1#:3#:4#|20##-0%-2#|0%.1#.20##|19##-20##",
            CUES["local_phone"],
            FAR_CONNECTORS,
        ),
        *[
            ExampleCase("name", names),
            ExampleCase(None, headings),
            ExampleCase(None, places),
        ]
        * 2,
        *[ExampleCase("name", f"{headings}|{names}", CUES["name"], NEAR_CONNECTORS)]
        * 2,
        ExampleCase("name", "*|* *|$ *", TITLES, " "),
        ExampleCase("name", "*|* *", "Dr|Mr|Mrs|Prof", ". "),
        ExampleCase(None, places, CUES["name"], NEAR_CONNECTORS),
        ExampleCase(
            None, headings, CUES["name"], " * * * | * * * * | * in | the | of | * * to "
        ),
        ExampleCase(
            None,
            headings,
            "the|in|of|a",
            " ",
            tail=f"{SUFFIX_TEMPLATES}| In A Long Heading",
        ),
    ]
    for kind, (clear, vague) in KIND_TEMPLATES.items():
        cues = CUES[kind]
        if clear:
            cases += [
                ExampleCase(kind, clear),
                ExampleCase(kind, clear, cues, f"{NEAR_CONNECTORS}|{FAR_CONNECTORS}"),
            ]
        if vague:
            cases += [
                ExampleCase(
                    kind,
                    vague,
                    cues,
                    NEAR_CONNECTORS,
                    f"{PREFIX_TEMPLATES}|{_format_choices('{} * *, ', NON_PERSONAL_CUES)}",
                ),
                ExampleCase(kind, vague, cues, f"{NEAR_CONNECTORS}|{FAR_CONNECTORS}"),
                ExampleCase(None, vague),
                ExampleCase(
                    None,
                    vague,
                    NON_PERSONAL_CUES,
                    NEAR_CONNECTORS,
                    f"{PREFIX_TEMPLATES}|{_format_choices('{} * * ', cues)}",
                ),
            ]
    for kind in ("card_number", "local_phone", "national_id"):
        clear, vague = KIND_TEMPLATES[kind]
        cases += [
            ExampleCase(
                kind,
                clear,
                opening=f"{PREFIX_TEMPLATES}|order * * * * |total * * * * * * ",
            ),
            ExampleCase(
                kind, vague, tail=_format_choices(" is * {0}| ({0})", CUES[kind])
            ),
            ExampleCase(
                None, clear, NON_PERSONAL_CUES, f"{NEAR_CONNECTORS}| #| no. | * is "
            ),
            ExampleCase(
                None,
                vague,
                f"{CUES[kind]}|*",
                FAR_CONNECTORS,
                tail=_format_choices(" {} *", UNITS),
            ),
        ]
    return cases


def _pick_choice(choices: Column | str, seed: Column) -> Column:
    options = F.split(choices, r"\|")
    return options[F.pmod(seed, F.size(options))]


def _pick_passage_word(seed: Column) -> Column:
    return F.col("host")[F.pmod(seed, F.size("host"))]


def _fill_phrase(phrase: Column, seed: Column) -> Column:
    """Replace the ``*`` placeholders in a phrase with consecutive words from the passage."""

    def prepend_word(part: Column, index: Column) -> Column:
        word = _pick_passage_word(F.shiftright(seed, 1) + index)
        return F.when(index > 0, F.concat(word, part)).otherwise(part)

    return F.concat_ws("", F.transform(F.split(phrase, r"\*"), prepend_word))


def _fill_mask(mask: Column, seed: Column) -> Column:
    choices = {symbol: list(alphabet) for symbol, alphabet in MASK_ALPHABETS.items()}
    choices |= {symbol: words.split("|") for symbol, words in WORD_LISTS.items()}
    choices = F.from_json(F.lit(json.dumps(choices)), "map<string, array<string>>")

    def expand_symbol(symbol: Column, index: Column) -> Column:
        symbol_seed = F.xxhash64(seed, index)
        options = F.try_element_at(choices, symbol)
        sampled = F.coalesce(
            options[F.pmod(symbol_seed, F.array_size(options))], symbol
        )
        return F.when(
            symbol == "*", F.initcap(_pick_passage_word(symbol_seed))
        ).otherwise(sampled)

    def fill_check_digits(value: Column) -> Column:
        zeroed = F.translate(value, "!~?", "000")
        luhn = luhn_remainder(extract_digits(zeroed))
        check_digits = {
            "!": (10 - luhn) % 10,
            "~": (13 - luhn) % 10,
            "??": 98 - iban_remainder(zeroed),
        }
        for symbol, digits in check_digits.items():
            value = F.replace(
                value, F.lit(symbol), F.format_string(f"%0{len(symbol)}d", digits)
            )
        return value

    return let(
        F.concat_ws("", F.transform(F.split(mask, ""), expand_symbol)),
        fill_check_digits,
    )


def _sample_passages(docs: DataFrame, n_passages: int, seed: int) -> DataFrame:
    """Sample up to ``n_passages`` documents and return one passage's words from each as ``host``."""
    doc_hash = F.xxhash64("doc_id", F.lit(seed))
    text = text_or_empty()
    n_offsets = F.greatest(F.length(text) - PASSAGE_CHARS, F.lit(0)) + 1
    passage = F.substr(
        text,
        F.pmod(F.xxhash64(doc_hash), n_offsets).cast("int") + 1,
        F.lit(PASSAGE_CHARS),
    )
    words = F.regexp_extract_all(F.lower(passage), F.lit(r"\b\p{L}{2,14}\b"), 0)
    sampled_docs = docs.where(
        F.pmod(doc_hash, F.lit(max(docs.count(), 1))) < n_passages
    )
    passages = sampled_docs.select(
        doc_hash.alias("lot"), F.array_append(words, "and").alias("host")
    )
    return checkpoint(passages.orderBy("lot", "host").limit(n_passages))


def generate_synthetic_examples(
    docs: DataFrame,
    n_examples: int = N_EXAMPLES,
    n_passages: int = N_PASSAGES,
    seed: int = 0,
) -> DataFrame:
    """Generate about ``n_examples`` training rows with ``text`` and ground-truth ``spans``.

    Context comes from one passage in each of at most ``n_passages`` documents. Only alphabetic
    words are used, so that real numbers and addresses in the documents are not learned as
    negatives. Empty input produces no examples.
    """
    passages = _sample_passages(docs, n_passages, seed)
    n_per_passage = max(n_examples // max(passages.count(), 1), 1)
    numbered = passages.withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(n_per_passage)))
    )
    numbered = numbered.repartition(docs.sparkSession.sparkContext.defaultParallelism)

    def derive_seed(salt: str) -> Column:
        return F.xxhash64("lot", "number", F.lit(salt))

    cases = [case._asdict() for case in _build_cases()]
    schema = (
        f"array<struct<{', '.join(f'{name}: string' for name in ExampleCase._fields)}>>"
    )
    sampled_case = F.from_json(F.lit(json.dumps(cases)), schema)[
        F.pmod(derive_seed("case"), F.lit(len(cases)))
    ]
    sampled_fields = {
        name: _pick_choice(name, derive_seed(name)) for name in ExampleCase._fields[1:]
    }
    prefix = F.concat(*(sampled_fields[name] for name in ("opening", "cue", "link")))
    n_values = F.when(
        F.pmod(derive_seed("list"), F.lit(LIST_INTERVAL)) == 0, 2
    ).otherwise(1)
    value_seeds = F.transform(
        F.sequence(F.lit(1), n_values), lambda n: F.xxhash64(derive_seed("value"), n)
    )
    parts = F.struct(
        _fill_phrase(prefix, derive_seed("lead words")).alias("lead"),
        F.transform(
            value_seeds,
            lambda value_seed: _fill_mask(sampled_fields["mask"], value_seed),
        ).alias("planted"),
        _pick_choice(F.lit(LIST_SEPARATORS), derive_seed("joint")).alias("joint"),
        _fill_phrase(sampled_fields["tail"], derive_seed("tail words")).alias("tail"),
    )
    start = "length(lead) + n * (length(planted[0]) + length(joint))"
    span = (
        f"named_struct('kind', kind, 'start', {start}, 'end', {start} + length(value))"
    )
    examples = with_struct_fields(
        numbered.select("*", F.inline(F.array(sampled_case))), parts
    ).selectExpr(
        "concat(lead, array_join(planted, joint), tail) AS text",
        f"filter(transform(planted, (value, n) -> {span}), span -> kind IS NOT NULL) AS spans",
    )
    return checkpoint(examples)
