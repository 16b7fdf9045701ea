"""Person name detection from word shape and context, using built-in Spark functions.

In cased scripts, every run of capitalised words is a candidate. Candidates are scored on shape and context features
and accepted if they reach ``MIN_SCORE``. Han and Arabic names require an adjacent cue word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from featuremill.functions.expressions import evaluate_once, literal

GIVEN_NAME_KINDS = ("female_name", "male_name", "given_name")
NAME_KINDS = (*GIVEN_NAME_KINDS, "surname")
MIN_SCORE = 2

# Common given names by gender and script.
GIVEN_NAMES = {
    (
        "female_name",
        "Latin",
    ): """Alice Amelia Ana Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth
        Emily Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María
        Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "male_name",
        "Latin",
    ): """Ahmed Alexander Andreas Andrew Antonio Bob Carlos Charles Christopher Daniel David
        François George Hans Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Lukas Manuel Matthew Michael
        Miguel Mohammed Nicolas Oliver Pablo Paul Peter Pierre Richard Robert Stefan Thomas William""".split(),
    (
        "female_name",
        "Cyrillic",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "male_name",
        "Cyrillic",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "female_name",
        "Greek",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "male_name",
        "Greek",
    ): "Γεώργιος Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
    ("female_name", "Arabic"): "خديجة زينب سارة عائشة فاطمة ليلى مريم".split(),
    ("male_name", "Arabic"): "إبراهيم أحمد خالد عبدالله محمد محمود مصطفى يوسف".split(),
}

# The most common Chinese surnames, ordered by frequency.
HAN_SURNAMES = (
    "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗郑梁谢宋唐许邓韩冯曹彭張劉陳楊黃趙吳"
)

# Honorifics, keyed by the kind of given name that follows them.
TITLES = {
    "female_name": "Mrs|Ms|Miss|Frau|Mme|Madame|Mlle|Sra|Señora|Госпожа|السيدة|الدكتورة",
    "male_name": "Mr|Sir|Herrn|Herr|Monsieur|Sr|Señor|Господин|السيد|الدكتور",
    "given_name": "Dr|Professor|Prof",
}

# Self-introduction phrases.
INTRODUCTIONS = "[Mm](?:y name is|ein Name ist|e llamo|i nombre es)|[Ii]ch heiße|[Jj]e m['’]appelle|[Мм]еня зовут|اسمي"

# Surname particles, and common surname prefixes and suffixes.
PARTICLES = "al|bin|da|de|del|della|den|der|di|dos|du|el|ibn|la|le|ter|van|von"
SURNAME_AFFIXES = (
    r" (?:Ma?c|O['’])\p{Lu}|(?:s[eo]n|ova?|ski|enko|escu|mann|ов|ова|ин|ина|ский)$"
)

# Sentence-initial words and job titles, which are capitalised but not part of a name.
LEADING_STOPWORDS = """about according after also an and as ask at before both but by call chairman coach contact dear director
    for from governor he hello her hi his how however if in is it judge later meet minister my no not of on or our
    please president senator she since so thank thanks that the their then there these they this those to today was
    we what when where while who why with yesterday you your aber als am auch das dem den der die ein eine im mit und
    von avec ce dans des elle et la le les pour un une con de el en las los para por una""".split()

# Words that indicate an organisation, a place, a work or a date rather than a person.
NON_PERSON_WORDS = """academy act agency airport association avenue award bank bay board boulevard bridge center centre church
    city club college committee company corp corporation council county court cup day department drive east express
    foundation general gmbh great group hall hospital hotel house inc institute international island journal kingdom
    lake lane league library license ltd ministry mount museum national nations new news north ocean office park party
    policy press prize public republic river road saint san santa school sea service services society software south
    square states station street studio system systems team times tower union united university valley version war west
    world january february march july september october november december monday tuesday wednesday thursday friday
    saturday sunday""".split()

# Context words that typically precede or follow a person's name, or precede a thing or a place.
PERSON_LEFT_CONTEXT = (
    "according to|ask(?:ed)?|author:?|by|call(?:ed)?|chairman|coach|contact:?|dear|director|governor|hello|hi|judge"
    "|mee?t|minister|name:|president|senator|signed,?|thank(?:s|ed)?,?|told"
)
PERSON_RIGHT_CONTEXT = "added|agreed|argued|asked|explained|joined|met|replied|said|says|spoke|told|who|wrote|sagte|dijo|a dit"
NON_PERSON_LEFT_CONTEXT = (
    "an?|at|in|its|near|the|this|das|de[mr]|die|eine[mnrs]?|im|la|les?|el|los"
)

TITLE = rf"(?:{'|'.join(TITLES.values())})\.? "
CAPITALISED_WORD = (
    r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}{1,30}+(?:-\p{L}{2,30}+)?+(?!\p{L})"
)
UPPERCASE_WORD = r"(?:\p{Lu}['’])?\p{Lu}{2,30}+(?:-\p{Lu}{2,30}+)?+(?![\p{L}\d])"
WORD = rf"(?!{TITLE}|(?i:{'|'.join(LEADING_STOPWORDS)})(?!\p{{L}}))(?:{CAPITALISED_WORD}|{UPPERCASE_WORD})"
NAME_CONNECTOR = rf" (?:\p{{Lu}}\. ){{0,2}}(?:(?:{PARTICLES})[ -]){{0,2}}"


def _listed(*scripts: str) -> str:
    names = (
        name
        for (_, script), script_names in GIVEN_NAMES.items()
        if script in scripts
        for name in script_names
    )
    return f"(?iu:{'|'.join(names)})"


KNOWN_GIVEN_NAME = _listed("Latin", "Cyrillic", "Greek")

# Run a cheap lookahead first, since most capitals only start a sentence. Exclude a word preceding a known given name.
CASED_NAME_SPAN = (
    rf"(?:{TITLE}){{1,3}}{WORD}(?:{NAME_CONNECTOR}{WORD}){{0,3}}|(?<=(?:{INTRODUCTIONS}) ){WORD}(?:{NAME_CONNECTOR}{WORD}){{0,3}}"
    rf"|(?=\S{{1,64}}+{NAME_CONNECTOR}\p{{Lu}})(?!(?!{KNOWN_GIVEN_NAME} )\S++ {KNOWN_GIVEN_NAME} \p{{Lu}}){WORD}(?:{NAME_CONNECTOR}{WORD}){{1,8}}+"
)
ARABIC_WORD = r"[ء-ي]{3,20}+"
ARABIC_NAME_SPAN = (
    rf"(?:(?:{TITLE}|(?<=اسمي )){ARABIC_WORD}|{_listed('Arabic')}(?= ال| بنت? | {_listed('Arabic')}))"
    rf"(?: بنت? {ARABIC_WORD}| {_listed('Arabic')}(?!\p{{L}})){{0,2}}(?: ال{ARABIC_WORD})?"
)
HAN_NAME = rf"[{HAN_SURNAMES}]\p{{IsHan}}"
HAN_NAME_SPAN = (
    rf"{HAN_NAME}{{1,2}}?(?=先生|女士|小姐|教授|博士|医生|老师|说|表示|[和与][{HAN_SURNAMES}])"
    rf"|(?<=我叫|我是|名叫|[和与]|^|\P{{L}}){HAN_NAME}{{1,2}}?(?=[是在的]|\P{{L}}|$)"
)
NAME_SPAN = rf"(?=[A-ZÀ-鿿])((?=[\p{{Lu}}ء-ي])(?<![\p{{L}}\d_@/-])(?:{CASED_NAME_SPAN}|{ARABIC_NAME_SPAN})|{HAN_NAME_SPAN})"
NAME_WORD = rf"{CAPITALISED_WORD}|{UPPERCASE_WORD}|\p{{IsHan}}++|(?<!\p{{L}})(?!بنت ){ARABIC_WORD}"
CONTEXT_CHARS = 24


def _score(before: Column, run: Column, after: Column, is_in_list: Column) -> Column:
    """Score a run of words as a person's name, based on its shape and its left and right context."""
    has_name_shape = run.rlike(
        f"^{CAPITALISED_WORD}(?:{NAME_CONNECTOR}{CAPITALISED_WORD}){{1,2}}$"
    )
    weighted_features = [
        (
            9,
            run.rlike(rf"^(?:{TITLE}|\P{{Lu}})")
            | before.rlike(rf"(?:{INTRODUCTIONS}) \z"),
        ),
        (4, run.rlike(f"^{KNOWN_GIVEN_NAME} ")),
        (1, has_name_shape),
        (1, run.rlike(rf" \p{{Lu}}\. |{SURNAME_AFFIXES}")),
        (1, has_name_shape & before.rlike(r"\p{Ll}[,:;]? \(?\z")),
        (
            1,
            has_name_shape
            & before.rlike(r"(?:^|\n)\z")
            & after.rlike(r"^(?:[\r\n]|\z)"),
        ),
        (1, has_name_shape & is_in_list),
        (2, before.rlike(rf"(?<!\p{{L}})(?i:{PERSON_LEFT_CONTEXT})(?<!\p{{Lu}}) \z")),
        (2, after.rlike(rf"^(?:['’]s|,? (?:{PERSON_RIGHT_CONTEXT}))(?!\p{{L}})")),
        (-2, before.rlike(rf"(?<!\p{{L}})(?i:{NON_PERSON_LEFT_CONTEXT}) \z")),
        (-3, run.rlike(r"^(?:(?:\p{Ll}++ )*+\p{Lu}\S*+ ){4}")),
        (-6, run.rlike(rf"(?i)(?:^| )(?:{'|'.join(NON_PERSON_WORDS)})(?: |$)")),
        (-6, run.rlike(r"(?:^| )(\p{Lu}\S++) \1(?: |$)")),
    ]
    return sum(
        F.when(feature, weight).otherwise(0) for weight, feature in weighted_features
    )


def _classify_name_words(run: Column) -> Column:
    """Label each word of a name with its kind. The last is a surname, unless it is the only word and has no title."""
    kind_by_name = {
        name.lower(): kind for (kind, _), names in GIVEN_NAMES.items() for name in names
    }
    title_kind = F.coalesce(
        *(
            F.when(run.rlike(rf"^(?:{titles})\.? "), kind)
            for kind, titles in TITLES.items()
        )
    )

    def label_words(words: Column) -> Column:
        def label_word(word: Column, index: Column) -> Column:
            is_surname = (index == F.size(words) - 1) & (
                (index > 0) | title_kind.isNotNull()
            )
            given_kind = F.coalesce(
                literal(kind_by_name, "map<string, string>")[F.lower(word)],
                title_kind,
                F.lit("given_name"),
            )
            return F.struct(
                word.alias("word"),
                F.when(is_surname, "surname").otherwise(given_kind).alias("kind"),
            )

        return F.transform(words, label_word)

    without_titles = F.regexp_replace(run, f"^(?:{TITLE})+", "")
    return evaluate_once(
        F.regexp_extract_all(without_titles, F.lit(NAME_WORD), 0), label_words
    )


def extract_names(text: Column, separator: str) -> Column:
    """Return the distinct (``word``, ``kind``) pairs from all names detected in a text.

    ``separator`` must be regex-safe and must not occur in any text.
    """

    def extract_from_parts(parts: Column) -> Column:
        def is_name(run: Column, index: Column) -> Column:
            before = F.get(parts, index - 1)
            after = F.get(parts, index + 1)
            delimiters = [", ", " and ", ", and ", " & ", " und ", " et ", " y ", " и "]
            is_in_list = (before.isin(delimiters) & (index > 1)) | (
                after.isin(delimiters) & (index + 2 < F.size(parts))
            )
            context_size = F.lit(CONTEXT_CHARS)
            return (index % 2 == 1) & (
                _score(
                    F.right(before, context_size),
                    run,
                    F.left(after, context_size),
                    is_in_list,
                )
                >= MIN_SCORE
            )

        return F.array_distinct(
            F.flatten(
                F.transform(
                    F.array_distinct(F.filter(parts, is_name)), _classify_name_words
                )
            )
        )

    return evaluate_once(
        F.split(
            F.regexp_replace(text, NAME_SPAN, f"{separator}$1{separator}"), separator
        ),
        extract_from_parts,
    )
