"""English (Porter, 1980) and Russian (Snowball) stemmers, implemented as regex rewrites.

Each stemmer is a list of (pattern, replacement) rules, applied in order to a lowercase word. ``#``
is a temporary marker that never occurs in an input word.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import length, regexp_replace, when

RewriteRules = Sequence[tuple[str, str]]

# English. A y that acts as a consonant is temporarily rewritten as Y.
VOWEL, CONSONANT = "[aeiouy]", "[^aeiouy#]"
MEASURE_1_PATTERN = f"{CONSONANT}*+{VOWEL}++{CONSONANT}"
MEASURE_2_PATTERN = f"{MEASURE_1_PATTERN}++{VOWEL}++{CONSONANT}"
SHORT_WORD = f"{CONSONANT}+{VOWEL}[^aeiouywxY]"
# Suffix replacements for Porter steps 2 and 3, followed by the suffixes removed in step 4.
STEP_2_SUFFIXES = {
    "ational|ation|ator": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer|ization": "ize",
    "bli|biliti": "ble",
    "alli|alism|aliti": "al",
    "entli": "ent",
    "eli": "e",
    "ousli|ousness": "ous",
    "iveness|iviti": "ive",
    "fulness": "ful",
    "logi": "log",
}
STEP_3_SUFFIXES = {"icate|iciti|ical": "ic", "alize": "al", "ative|ful|ness": ""}
STEP_4_SUFFIXES = {
    "al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|(?<=[st]#?)ion|ou|ism|ate|iti|ous|ive|ize": ""
}


def _longest_suffix_rules(
    suffix_map: dict[str, str], stem_pattern: str
) -> RewriteRules:
    """Build rules that replace the longest matching suffix if the start of the stem matches ``stem_pattern``."""
    return [
        (f"({'|'.join(suffix_map)})$", "#$1"),
        *[
            (f"^({stem_pattern}.*)#(?:{suffixes})$", f"$1{replacement}")
            for suffixes, replacement in suffix_map.items()
        ],
        ("#", ""),
    ]


ENGLISH_RULES: RewriteRules = [
    (f"(^|{VOWEL})y", "$1Y"),
    ("(?:(?<=ss|i)es|(?<!s)s)$", ""),
    (f"^({CONSONANT}*+{VOWEL}.*)(?:(?<!e)ed|ing)$", "$1#"),
    (f"^({MEASURE_1_PATTERN}.*)eed$", "$1ee"),
    (f"(at|bl|iz|^{SHORT_WORD})#", "$1e"),
    (r"([^aeiouylsz])\1#|#", "$1"),
    (f"^({CONSONANT}*+{VOWEL}.*)[yY]$", "$1i"),
    *_longest_suffix_rules(STEP_2_SUFFIXES, MEASURE_1_PATTERN),
    *_longest_suffix_rules(STEP_3_SUFFIXES, MEASURE_1_PATTERN),
    *_longest_suffix_rules(STEP_4_SUFFIXES, MEASURE_2_PATTERN),
    (f"^(?!{SHORT_WORD}e$)({MEASURE_1_PATTERN}.*)e$", "$1"),
    (f"^(?={MEASURE_2_PATTERN})(.*l)l$", "$1"),
    ("Y", "y"),
]

# Russian suffixes by part of speech. A "|" inserted after the first vowel restricts matches to the RV region.
RUSSIAN_VOWELS = "аеиоуыэюя"
GERUND = "(?<=[ая])(?:в|вши|вшись)|[иы](?:в|вши|вшись)"
ADJECTIVE = "ее|ие|ые|ое|ими|ыми|ей|ий|ый|ой|ем|им|ым|ом|его|ого|ему|ому|их|ых|ую|юю|ая|яя|ою|ею"
PARTICIPLE = "(?<=[ая])(?:ем|нн|вш|ющ|щ)|ивш|ывш|ующ"
VERB = (
    "(?<=[ая])(?:ла|на|ете|йте|ли|й|л|ем|н|ло|но|ет|ют|ны|ть|ешь|нно)"
    "|ила|ыла|ена|ейте|уйте|ите|или|ыли|ей|уй|ил|ыл|им|ым|ен|ило|ыло|ено|ят|ует|уют|ит|ыт|ены|ить|ыть|ишь|ую|ю"
)
NOUN = "а|ев|ов|ие|ье|е|иями|ями|ами|еи|ии|и|ией|ей|ой|ий|й|иям|ям|ием|ем|ам|ом|о|у|ах|иях|ях|ы|ь|ию|ью|ю|ия|ья|я"
RUSSIAN_SYLLABLE = f"[{RUSSIAN_VOWELS}|]++[^{RUSSIAN_VOWELS}]"

RUSSIAN_RULES: RewriteRules = [
    ("ё", "е"),
    (f"^([^{RUSSIAN_VOWELS}]*+.?)", "$1|"),
    (f"(?:{GERUND})$", "#"),
    ("с[яь]$", ""),
    (f"(?:{PARTICIPLE})?(?:{ADJECTIVE})$", "#"),
    (f"(?:{VERB})$", "#"),
    (f"(?:{NOUN}|#)$", ""),
    ("и$", ""),
    (f"^([^{RUSSIAN_VOWELS}]*+{RUSSIAN_SYLLABLE}++{RUSSIAN_SYLLABLE}.*)ость?$", "$1"),
    ("(?:(?<=н)н(?:ейше?)?|ейше?|ь)$", ""),
    (r"\|", ""),
]


def stem(word: Column) -> Column:
    """Stem a lowercase word, using the Russian rules if it ends in Cyrillic and the English rules otherwise."""
    return (
        when(word.rlike(r"\p{IsCyrillic}$"), _apply_rewrite_rules(word, RUSSIAN_RULES))
        .when(length(word) > 2, _apply_rewrite_rules(word, ENGLISH_RULES))
        .otherwise(word)
    )


def _apply_rewrite_rules(word: Column, rules: RewriteRules) -> Column:
    for pattern, replacement in rules:
        word = regexp_replace(word, pattern, replacement)
    return word
