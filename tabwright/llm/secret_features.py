"""Find candidate credentials and extract the features a classifier uses to reject false positives."""

import math
import re
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache

# Keywords that indicate a credential.
SECRET_WORDS = frozenset(
    "access apikey auth authorization bearer credential credentials key pass passphrase passwd password private "
    "pwd secret token".split()
)
# Keywords that indicate a random-looking value that is not a secret, or an example value.
NON_SECRET_WORDS = frozenset(
    "build card checksum commit digest etag example file hash id integrity isbn md name number order path public "
    "ref request revision sha trace url uuid version".split()
)
# Path components where credentials are usually fake (samples) or usually real (configuration).
SAMPLE_PATH_WORDS = frozenset(
    "doc docs example examples fixture fixtures mock sample samples spec test tests".split()
)
CONFIG_PATH_WORDS = frozenset(
    "conf config credentials deploy env ini prod properties settings yaml yml".split()
)
# Words commonly found in placeholders and identifiers.
DICTIONARY = tuple(
    "access account admin api app application auth base bucket build cache change client code com config content "
    "create current data database default delete demo dev dummy enter env environ example factory fake file from "
    "get handler header here host http index input insert internal item key list load local login main manager "
    "message model name none null number object option password path placeholder private prod project provider "
    "public read redacted replace request response sample secret server service session set settings string "
    "system test the this todo token type update url user value version with www your".split()
)
# Prefixes of JSON web tokens and of API keys for widely used services.
KEY_PREFIXES = tuple(
    "AIza AKIA ASIA eyJ gho_ ghp_ ghs_ github_pat_ glpat- hf_ npm_ sk- sk_live_ xoxb- xoxp-".split()
)

_CANDIDATE_PATTERN = re.compile(
    r"""
      (-----BEGIN[A-Z ]{1,20}PRIVATE\ KEY-----(?:[^-]|-(?!----))++(?:-----END[A-Z ]{1,20}PRIVATE\ KEY-----)?)
    | ://[^\s:/@]{1,64}:([^\s/@]{4,256})(?=@)
    | [=:][ \t]{0,8}(?!["']?\w{1,16}://)(?:["']([!#-&(-~]{6,}+)["']|(?!//)([!#-&*+\--:<-~]{7,}[0-9A-Za-z=!]))
    | (?<![\w+/.-])([0-9A-Za-z+/_.-]{15,}[0-9A-Za-z+/_-]={0,2})
    """,
    re.VERBOSE | re.ASCII,
)
_PLAIN_WORD_PATTERN = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_CHAR_CLASS_TABLE = str.maketrans(
    string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "0" * 10
)
_CONTEXT_CHARS = 48
_NEIGHBOURS = 3


def find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of private key blocks, passwords in URLs, assigned values, and long tokens that are not words."""
    for match in _CANDIDATE_PATTERN.finditer(text):
        candidate = match[match.lastindex]
        is_bare_token = match.lastindex == _CANDIDATE_PATTERN.groups
        if (
            not is_bare_token
            or candidate.startswith(KEY_PREFIXES)
            or not _PLAIN_WORD_PATTERN.fullmatch(candidate)
        ):
            yield match.span(match.lastindex)


def features(
    text: str, start: int, end: int, path: str, dictionary: Sequence[str]
) -> dict[str, float]:
    """Compute a candidate's features from its length, characters, dictionary words, file path and surrounding text."""
    value = text[start:end]
    left_context = text[max(0, start - _CONTEXT_CHARS) : start]
    length = len(value)
    n_pairs = max(1, len(value) - 1)
    char_classes = value.translate(_CHAR_CLASS_TABLE)
    words_before = _words(left_context.rpartition("\n")[2])[-_NEIGHBOURS:]
    words_after = _words(text[end : end + _CONTEXT_CHARS].partition("\n")[0])[
        :_NEIGHBOURS
    ]
    path_words = _words(path)
    return {
        "length": length,
        "entropy": -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        "digit_share": char_classes.count("0") / length,
        "upper_share": char_classes.count("A") / length,
        "lower_share": char_classes.count("a") / length,
        "separator_share": sum(map(value.count, "./_-")) / length,
        "hexadecimal": not value.strip(string.hexdigits),
        "key_prefix": value.startswith(("-----BEGIN", *KEY_PREFIXES)),
        "class_transitions": sum(a != b for a, b in zip(char_classes, char_classes[1:]))
        / n_pairs,
        "small_transitions": sum(
            abs(ord(a) - ord(b)) <= 1 for a, b in zip(value, value[1:])
        )
        / n_pairs,
        "dictionary_coverage": sum(
            map(len, _compile_alternation(tuple(dictionary)).findall(value.lower()))
        )
        / length,
        "sample_path": not SAMPLE_PATH_WORDS.isdisjoint(path_words),
        "settings_path": not CONFIG_PATH_WORDS.isdisjoint(path_words),
        "assigned": left_context.rstrip("\"' \t").endswith(("=", ":")),
        "in_url_login": left_context.endswith(":") and text.startswith("@", end),
        "after_secret_word": not SECRET_WORDS.isdisjoint(words_before[-1:]),
        "after_harmless_word": not NON_SECRET_WORDS.isdisjoint(words_before[-1:]),
        "secret_neighbours": len(SECRET_WORDS.intersection(words_before + words_after)),
        "harmless_neighbours": len(
            NON_SECRET_WORDS.intersection(words_before + words_after)
        ),
    }


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


@cache
def _compile_alternation(words: tuple[str, ...]) -> re.Pattern:
    return re.compile("|".join(map(re.escape, sorted(words, key=len, reverse=True))))
