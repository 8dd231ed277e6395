"""Licence scan: texts that are a known licence as a whole, found by digest.

Copies of one licence differ in case, punctuation, line breaks, spelling and in whose
copyright they state. All that is normalised away, and what is left is hashed, so a
corpus of any size is checked by one join on digests.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words of titles, which come in many forms: "MIT License", "The MIT License (MIT)", or none.
TITLE_WORDS = (
    r"the|mit|expat|x11|isc|zlib|libpng|bsd|0bsd|freebsd|zero|two|three|clause|new|simplified|revised|modified|license|"
    r"gnu|general|lesser|library|free|documentation|public|apache|mozilla|version|january|february|june|november|"
    r"https?|www|org|licenses|v?\d+"
)
#: First words of the terms, behind title and owners; the last ones stand in Apache's notice.
FIRST_WORDS = (
    "permission is hereby granted free of charge|permission to use copy modify|redistribution and use in source and binary|"
    "this software is provided as is without|everyone is permitted to copy|terms and conditions for use reproduction|"
    "definitions 1 |licensed under the apache license"
)
#: Lines of more words than a title has are terms, and this many of their words tell where terms start.
LONGEST_TITLE, WORDS_TOLD = 8, 6
#: Licences are also given without the advice behind this line.
LAST_LINE = "end of terms and conditions"
#: Spellings that mean the same in licences: as found, as compared.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "fulfil ": "fulfill ",
    "favour": "favor",
    "licence": "license",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "sub license": "sublicense",
    "whilst": "while",
}

#: Anything within a line but letters and digits.
_NO_WORD = r"[^\p{L}\p{N}\r\n]"


def _plain(text: Column | str) -> Column:
    """A text column in lower case and one spelling, without punctuation; © stands for the word "copyright".

    A line that starts with a copyright and its year, or "by", stands between two ¶.
    """
    plain = F.regexp_replace(F.translate(F.lower(text), "¶", " "), r"©|\(c\)", " copyright ")
    plain = F.regexp_replace(plain, rf"(?m)^({_NO_WORD}*+(?:copyright{_NO_WORD}++)++(?:\d|by ).*+)$", "¶$1¶")
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}¶]+", " "))
    for found, compared in SPELLINGS.items():
        plain = F.replace(plain, F.lit(found), F.lit(compared))
    return F.regexp_replace(plain, r"(?:\bcopyright )+", "©")


def canonical_text(text: Column | str, first_words: str = FIRST_WORDS) -> Column:
    """A text column in lower case and one spelling, without title, owners and punctuation.

    Title and owners end where the terms start, which `first_words` tells, with or without
    line breaks. A line that states a copyright with its year is left out whatever its length.
    Elsewhere, what follows a word "copyright" for over 200 characters is no owner but text
    of its own, so an article that ends with a licence isn't taken for one.
    """
    line = rf"¶ ?©(?:(?!{first_words})[^¶])*+¶ ?"
    owners = rf"(?:(?:{line}|¶? ?©)(?:(?!{first_words})[^©¶]){{0,200}}+)++(?={first_words})"
    title = rf"^(?:(?:{TITLE_WORDS}) )"
    plain = _plain(text)
    for head in (rf"{title}*+{owners}", rf"{title}++(?={first_words})", owners):
        plain = F.regexp_replace(plain, head, "")
    return F.trim(F.regexp_replace(plain, " ?¶ ?", " "))


def first_words_of(known: DataFrame) -> str:
    """FIRST_WORDS with those of the known licences that start otherwise.

    Their terms start at the first line that is too long for a title and states no
    copyright. A few words per known licence are gathered, none of the documents.
    """
    def is_term(line: Column) -> Column:
        plain = _plain(line)
        return ~F.contains(plain, F.lit("©")) & (F.size(F.split(plain, " ")) > LONGEST_TITLE)

    line = F.get(F.filter(F.split("text", r"\R"), is_term), F.lit(0))
    words = F.array_join(F.slice(F.split(_plain(line), " "), 1, WORDS_TOLD), " ")
    others = known.where(~F.rlike(_plain("text"), F.lit(FIRST_WORDS))).select(words.alias("words")).distinct()
    return "|".join([FIRST_WORDS, *sorted(r["words"] for r in others.where("words is not null").collect())])


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, text) of the licences that come with the library, named by their SPDX identifiers."""
    files = sorted(resources.files("starline.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name)
    rows = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files if f.name.endswith(".txt")]
    return spark.createDataFrame(rows, "licence string, text string")


def licences_of_texts(documents: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, digest, licence) per document row; licence is NULL unless the whole text is a known one.

    `known` holds (licence, text); owners are left out of any licence in it. Repeated rows
    each keep their row, and an empty table gives an empty result.
    Of known licences with equal canonical texts the first by name is given. NULL texts
    and texts without letters or digits have no digest and no licence.
    """
    canonical = F.nullif(canonical_text("text", first_words_of(known)), F.lit(""))
    forms = F.array(canonical, F.concat(F.substring_index(canonical, LAST_LINE, 1), F.lit(LAST_LINE)))
    forms = F.when(F.contains(canonical, F.lit(LAST_LINE)), forms).otherwise(F.array(canonical))
    digests = known.select(F.explode(forms).alias("form"), "licence").where("form is not null")
    digests = digests.select(F.sha2("form", 256).alias("digest"), "licence")
    digests = digests.groupBy("digest").agg(F.min("licence").alias("licence"))
    scanned = documents.select("doc_id", F.sha2(canonical, 256).alias("digest"))
    return scanned.join(digests, "digest", "left").select("doc_id", "digest", "licence")
