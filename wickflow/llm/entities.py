"""PII and credential detection using regular expressions and short name lists.

A mention consists of a sensitive *core* between a non-sensitive prefix (*head*) and suffix (*tail*),
such as a country code or a top-level domain. The normalized core identifies the entity across formats.
"""

from collections.abc import Hashable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

NameLists = Mapping[Hashable, Sequence[str]]

# Common given names, by script and gender.
GIVEN_NAMES: NameLists = {
    ("latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Isabel Jane Jennifer "
        "Julia Laura Linda Lucia Maria Marie Mary Olivia Patricia Sarah Sophie Susan"
    ).split(),
    ("latin", "male"): (
        "Antonio Carlos Charles Daniel David George Hans Henry James Javier John Joseph Juan Klaus Louis "
        "Lukas Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
# Honorifics that precede a name, and surname suffixes that indicate gender or origin.
_TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra Господин Госпожа".split()
_SURNAME_ENDINGS = "ski ska ов ова ев ева ин ина ский ская ος ου ης η".split()
# Surname particles and street suffixes.
_PARTICLES = "al bin da de del della den der di du la le van von".split()
_STREETS = "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St".split()
# Access key prefixes used by common services.
_KEY_PREFIXES = "A[KS]IA AIza gh[opsu]_ github_pat_ glpat- [rs]k_(?:live|test)_ sk- xox[abp]-".split()

_START = r"(?<![\p{LC}\p{N}])"
_END = r"(?![\p{LC}\p{N}])"
_SURNAME = r"(?:\p{Lu}')?\p{Lu}\p{Ll}{1,40}+(?:-?\p{Lu}\p{Ll}{1,40}+)?"
_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:1[0-2]|0?[1-9])"
_DAY = r"(?:3[01]|[12]\d|0?[1-9])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX = "[0-9A-Fa-f]"


class EntityPattern(NamedTuple):
    """One format of an entity kind, defined by Java regular expressions without capturing groups.

    If ``cue`` is set, it is used as a lookbehind and must immediately precede the match.
    """

    kind: str
    core: str
    head: str = ""
    tail: str = ""
    cue: str = ""

    @property
    def pattern(self) -> str:
        """The regex that finds this format in text. Numbers match even when directly followed by a word."""
        end_boundary = (
            r"(?!\p{LC}{0,64}+\p{N})"
            if self.kind in ("phone", "card", "national_id", "ipv4")
            else _END
        )
        lookbehind = f"(?<={self.cue})" if self.cue else ""
        return (
            lookbehind
            + "".join(
                f"(?:{part})" for part in (self.head, self.core, self.tail) if part
            )
            + end_boundary
        )


_ENTITY_PATTERNS = (
    EntityPattern(
        "email",
        r"[\p{LC}\p{N}_][\p{LC}\p{N}._%+-]{0,63}+@(?:[\p{LC}\p{N}-]{1,63}+\.){1,8}",
        tail=r"\p{LC}{2,24}",
    ),
    EntityPattern("secret", r"[A-Za-z0-9_-]{16,}+", head="|".join(_KEY_PREFIXES)),
    EntityPattern("secret", r"[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+", head="eyJ"),
    EntityPattern(
        "secret",
        r"[^\s/@]{1,128}+",
        head=r"[a-z][a-z0-9+]{1,20}+://[^\s:/@]{0,64}+:",
        tail=r"@[\w.-]*\w",
    ),
    EntityPattern(
        "secret",
        r"[A-Za-z0-9+/][A-Za-z0-9+/=\s]{31,}+",
        head=r"BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+",
    ),
    EntityPattern(
        "secret",
        r"""[^\s"']{5,}[^\s"'.,;]""",
        head=r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?(?:= ?["']?|: ?["']|: ?(?=\S{0,64}\d))""",
    ),
    EntityPattern("iban", r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?"),
    EntityPattern("card", r"\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{4,5}"),
    EntityPattern("national_id", r"\d{3}-\d{2}-\d{4}"),
    EntityPattern("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityPattern(
        "hex_address",
        rf"(?:{_HEX}{{1,4}}+:){{7}}{_HEX}{{1,4}}|(?:{_HEX}{{2}}:){{5}}{_HEX}{{2}}",
    ),
    EntityPattern(
        "hex_address",
        rf"{_HEX}{{4}}:(?:{_HEX}{{1,4}}+:){{0,5}}(?::{_HEX}{{1,4}}+){{1,6}}",
    ),
    EntityPattern(
        "phone", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}", head=r"(?:\+1[ .-]?)?"
    ),
    EntityPattern(
        "phone", r"\(?\d(?:[ .()-]{0,2}\d){6,11}", head=r"\+(?:[17]|\d{2})[ .-]?"
    ),
    EntityPattern(
        "street",
        r"[1-9]\d{0,4}+[A-Za-z]?(?: \p{Lu}\p{Ll}{1,30}+){1,3}?",
        tail=f" (?:{'|'.join(_STREETS)})",
    ),
    EntityPattern(
        "birth_date",
        rf"{_YEAR}-{_MONTH}-{_DAY}|{_DAY}\.{_MONTH}\.{_YEAR}|{_MONTH}/{_DAY}/{_YEAR}",
        cue=r"\b(?i:born|born on|birthday|date of birth|DOB):? ",
    ),
    EntityPattern("secret", r"(?=\S{0,64}\d)[\w.~+/-]{15,}\w", cue="Bearer "),
)
_SURNAME_ENTITY_PATTERN = EntityPattern(
    "surname", r"\p{Lu}.+?", tail="|".join([*_SURNAME_ENDINGS, ""])
)

# Entity kinds normalized by stripping separators and by lower-casing, respectively.
NUMERIC_KINDS = ("phone", "card", "national_id", "iban")
CASE_INSENSITIVE_KINDS = ("email", "hex_address", "surname")


def extract_person_names(text: Column, given_names: NameLists) -> Column:
    """Extract the distinct words of names starting with a title or known given name, as a pipe-delimited string.

    A name may include one given name that is not in ``given_names``. Initials and particles are omitted.
    """
    given_name = _given_name_pattern(given_names)
    title = f"(?:{'|'.join(_TITLES)})"
    particle = f"(?:{'|'.join(_PARTICLES)})"
    name_word = f"(?!{title}{_END}){_SURNAME}"
    full_name_regex = (
        rf"(?=\p{{Lu}}\p{{Ll}}++\.? (?:\p{{Lu}}|{particle} )){_START}"
        rf"(?:{title}\.? |(?={given_name} (?:\p{{Lu}}\. ?){{0,3}}(?:{particle} ){{0,2}}{name_word}{_END}))"
        rf"((?:{given_name} ){{0,3}}(?:{name_word} )?(?:\p{{Lu}}\. ?){{0,3}}(?:{particle} ){{0,2}}{name_word}){_END}"
    )
    names = F.array_join(F.regexp_extract_all(text, F.lit(full_name_regex), 1), " ")
    words = F.array_distinct(F.regexp_extract_all(names, F.lit(_SURNAME), 0))
    return F.array_join(F.sort_array(words, asc=False), "|")


def mention_pattern(names: Column) -> Column:
    """Build a regex matching all entity patterns and any occurrence of ``names`` from :func:`extract_person_names`."""
    entity_regex = "|".join(
        entity_pattern.pattern for entity_pattern in _ENTITY_PATTERNS
    )
    # Fast path that skips most words: only a secret can start with a plain word followed by a space.
    plain_word_guard = r"(?!\p{LC}\p{Ll}*+[.,]?\s(?![=:]))"
    names_regex = F.when(
        names != "", F.concat(F.lit("|(?:"), names, F.lit(f"){_END}"))
    ).otherwise("")
    return F.concat(
        F.lit(f"{_START}(?:{plain_word_guard}(?:{entity_regex})"),
        names_regex,
        F.lit(")"),
    )


def parse_mention(mention: Column, given_names: NameLists) -> Column:
    """Parse a :func:`mention_pattern` match into a struct of ``kind``, ``head``, ``core`` and ``tail``."""

    def add_when_clause(case_expr: Column, entity_pattern: EntityPattern) -> Column:
        anchored_regex = rf"\A({entity_pattern.head})({entity_pattern.core})({entity_pattern.tail})\z"
        groups = enumerate(("head", "core", "tail"), 1)
        parts = (
            F.regexp_extract(mention, anchored_regex, group).alias(name)
            for group, name in groups
        )
        return case_expr.when(
            mention.rlike(anchored_regex),
            F.struct(F.lit(entity_pattern.kind).alias("kind"), *parts),
        )

    return reduce(
        add_when_clause,
        (
            *_ENTITY_PATTERNS,
            EntityPattern("given_name", _given_name_pattern(given_names)),
            _SURNAME_ENTITY_PATTERN,
        ),
        F,
    )


def normalize_entity(kind: Column, core: Column) -> Column:
    """Return the canonical form of ``core``, normalizing separators, case or date format according to ``kind``."""
    stripped = F.regexp_replace(core, "[^0-9A-Z]", "")
    normalized = F.when(kind.isin(*NUMERIC_KINDS), stripped).when(
        kind.isin(*CASE_INSENSITIVE_KINDS), F.lower(core)
    )
    return normalized.when(kind == "birth_date", _to_iso_date(core)).otherwise(core)


def format_like(kind: Column, core: Column, replacement: Column) -> Column:
    """Format the normalized ``replacement`` with the separators, capitalization or date field order of ``core``."""
    characters = F.split(replacement, "")
    separated = F.zip_with(
        F.split(core, "[0-9A-Z]"),
        characters,
        lambda sep, char: F.concat_ws("", sep, char),
    )
    upper_mask = F.transform(F.split(core, ""), lambda char: char != F.lower(char))
    cased = F.zip_with(
        upper_mask,
        characters,
        lambda is_upper, char: F.when(is_upper, F.upper(char)).otherwise(char),
    )
    formatted = (
        F.when(kind.isin(*NUMERIC_KINDS), separated)
        .when(kind.isin(*CASE_INSENSITIVE_KINDS), cased)
        .otherwise(characters)
    )
    date_template = (
        F.when(core.contains("."), "$3.$2.$1")
        .when(core.contains("/"), "$2/$3/$1")
        .otherwise("$0")
    )
    date = F.regexp_replace(replacement, F.lit(r"(\d+)-(\d+)-(\d+)"), date_template)
    return F.when(kind == "birth_date", date).otherwise(F.array_join(formatted, ""))


def _given_name_pattern(given_names: NameLists) -> str:
    names = [name for name_list in given_names.values() for name in name_list]
    if min(map(len, given_names.values()), default=0) < 2 or len(set(names)) < len(
        names
    ):
        raise ValueError(
            "each list of given names needs two or more, and no name may be listed twice"
        )
    if not all(
        name.isalpha() and name[0].isupper() and name[1:].islower() for name in names
    ):
        raise ValueError("a given name is a capital followed by small letters")
    return f"(?:{'|'.join(names)})"


def _to_iso_date(raw_date: Column) -> Column:
    """Convert a date string to ISO format. Days past the end of the month roll over into the next month."""
    reordered = F.regexp_replace(raw_date, r"(\d+)\.(\d+)\.(\d+)", "$3-$2-$1")
    date_parts = F.split(
        F.regexp_replace(reordered, r"(\d+)/(\d+)/(\d+)", "$3-$1-$2"), "-"
    )
    year, month, day = (F.get(date_parts, index).try_cast("int") for index in range(3))
    return F.date_add(F.make_date(year, month, F.lit(1)), day - 1).cast("string")
