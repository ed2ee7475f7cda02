"""Part-of-speech annotation of posts and proper-noun counts.

No trained model is involved: each whitespace token is tagged (Penn
Treebank tag names) by a stated closed-class word list and by the word's
shape: numbers, punctuation, a capital letter away from the start of a
sentence, and common English suffixes.  The tagging runs inside each row
with array functions (``transform`` over the token array), so no token is
shuffled and each post is annotated where it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import WHITESPACE_RUN
from tessera.sources.tables import read_table

# Closed-class English words and their tags.
CLOSED_CLASS = {
    "DT": ["the", "a", "an", "this", "that", "these", "those", "every", "each", "some", "any", "no",
           "all", "both", "another", "either", "neither"],
    "IN": ["of", "in", "on", "at", "by", "for", "with", "from", "about", "as", "into", "over", "after",
           "before", "between", "through", "during", "under", "without", "within", "against", "among",
           "since", "until", "upon", "than", "because", "if", "while", "although", "though", "near"],
    "CC": ["and", "or", "but", "nor", "yet", "so"],
    "PRP": ["i", "you", "he", "she", "it", "we", "they", "me", "him", "her", "us", "them"],
    "PRP$": ["my", "your", "his", "its", "our", "their"],
    "MD": ["can", "could", "may", "might", "must", "shall", "should", "will", "would"],
    "TO": ["to"],
    "VBZ": ["is", "has", "does"],
    "VBP": ["are", "am", "have", "do"],
    "VBD": ["was", "were", "had", "did"],
    "VB": ["be"],
    "VBN": ["been"],
    "WDT": ["which"],
    "WP": ["who", "whom", "what"],
    "WP$": ["whose"],
    "RB": ["not", "very", "also", "just", "only", "then", "here", "now", "never", "always", "often"],
    "EX": ["there"],
}
# The same for the other languages, under the Penn tag that is nearest.
GERMAN = {
    "DT": "der die das den dem des ein eine einen einem einer eines kein keine keinen keinem keiner keines dieser diese "
          "dieses diesen diesem jeder jede jedes jeden jedem alle allen aller",
    "IN": "in im ins an am ans auf aus bei beim mit nach von vom zu zum zur für über unter vor hinter neben zwischen durch "
          "gegen ohne um bis seit während wegen als wie wenn weil dass ob",
    "CC": "und oder aber denn sondern",
    "PRP": "ich du er sie es wir ihr mich dich sich uns euch mir dir ihm ihn ihnen man",
    "PRP$": "mein meine meinen meinem meiner meines dein deine deinen deinem deiner sein seine seinen seinem seiner seines "
            "ihre ihren ihrem ihrer ihres unser unsere unseren unserem unserer euer eure euren eurem eurer",
    "VBP": "ist sind war waren bin bist hat haben hatte hatten wird werden wurde wurden kann können muss müssen soll will",
    "RB": "nicht auch nur noch schon sehr hier dort dann nun immer nie so",
}
FRENCH = {
    "DT": "le la les un une des du au aux ce cet cette ces chaque tout toute tous toutes aucun aucune",
    "IN": "de à en dans par pour avec sans sur sous entre vers chez contre depuis pendant avant après que si comme quand",
    "CC": "et ou mais donc or ni car",
    "PRP": "je tu il elle on nous vous ils elles me te se lui leur eux moi toi y",
    "PRP$": "mon ma mes ton ta tes son sa ses notre nos votre vos leurs",
    "VBP": "est sont était étaient suis es sommes êtes a ont avait avaient ai as avons avez être avoir fait",
    "WP": "qui quoi dont où",
    "RB": "ne pas plus très aussi ici là alors toujours jamais",
}
SPANISH = {
    "DT": "el la los las un una unos unas lo este esta estos estas ese esa esos esas cada todo toda todos todas ningún",
    "IN": "de del a al en con por para sin sobre entre hasta desde hacia contra durante según que si como cuando porque",
    "CC": "y e o u pero sino ni",
    "PRP": "yo tú él ella usted nosotros vosotros ellos ellas ustedes me te se nos os le les",
    "PRP$": "mi mis tu tus su sus nuestro nuestra nuestros nuestras vuestro vuestra",
    "VBP": "es son era eran soy eres somos fue fueron está están ha han había habían hay ser estar haber",
    "WP": "quien quienes cual cuales donde",
    "RB": "no muy también solo ya aquí allí entonces siempre nunca más",
}
WORD_LISTS = {"en": CLOSED_CLASS} | {code: {tag: words.split() for tag, words in lists.items()}
                                     for code, lists in (("de", GERMAN), ("fr", FRENCH), ("es", SPANISH))}
# German writes every noun with a capital. These words before it, or these endings, show that it is no name.
BEFORE_NOUNS = [*WORD_LISTS["de"]["DT"], *WORD_LISTS["de"]["PRP$"], "im", "ins", "am", "ans", "beim", "vom", "zum", "zur"]
NOUN_ENDINGS = r"(?:ung|heit|keit|schaft|tion|tät)(?:en)?$|(?:nis|tum|chen|lein|ismus)$"
PROPER_NOUN_TAGS = ["NNP", "NNPS"]


def _core(token: Column, language: Column) -> Column:
    """The token without leading and trailing punctuation, in French also without an elided word (l', d')."""
    core = F.regexp_replace(token, r"^\p{P}+|\p{P}+$", "")
    return F.when(language == "fr", F.regexp_replace(core, r"^(?:[cdjlmnst]|qu)['’](?=\p{L})", "")).otherwise(core)


def _in_list(word: Column, tag: str, language: Column) -> Column:
    """Whether the language's list has the word under ``tag``; every list counts for an unknown language."""
    # One set for all languages keeps the generated code small enough to be compiled.
    listed = [f"{key} {w}" for code, lists in WORD_LISTS.items() for w in lists.get(tag, []) for key in (code, "")]
    return F.concat(language, F.lit(" "), word).isin(*listed)


def _context(previous: Column, language: Column) -> tuple[Column, Column]:
    """What the token before one says of it: that it starts a sentence, and that it is a German noun if it has a capital."""
    # Few tokens hold a full stop or the like, so few reach the pattern.
    marked = previous.contains(".") | previous.contains("!") | previous.contains("?")
    starts = previous.isNull() | (marked & previous.rlike(r"[.!?][\p{Pe}\p{Pf}\"']*$"))
    return starts, F.coalesce((language == "de") & F.lower(previous).isin(*BEFORE_NOUNS), F.lit(False))


def _tag(token: Column, core: Column, language: Column, sentence_start: Column, before_noun: Column) -> Column:
    """Penn tag of one token (``core``: the token without edge punctuation;
    ``sentence_start`` and ``before_noun``: its ``_context``).
    Branches are tried in order and only until one matches, so the cheap
    tests (punctuation, word list) come first."""
    word = F.lower(core)
    first = F.substring(core, 1, 1)
    capital = (F.upper(first) == first) & (F.lower(first) != first)
    tag = F.when(core == "", F.when(token.contains("."), F.lit("."))
                 .when(token.contains("!") | token.contains("?"), F.lit("."))
                 .when(token.contains(","), F.lit(","))
                 .when(token.contains(":") | token.contains(";"), F.lit(":"))
                 .otherwise(F.lit("SYM")))
    for name in CLOSED_CLASS:
        tag = tag.when(_in_list(word, name, language), F.lit(name))
    proper = capital & ~sentence_start
    german_noun = (language == "de") & proper & (before_noun | core.rlike(NOUN_ENDINGS))
    plural = (core.endswith("s") & ~core.endswith("ss") & ~core.endswith("is")
              & ~core.endswith("us") & (F.length(core) > 3))
    return (tag.when(core.rlike(r"^[+-]?\d[\d,.]*$"), F.lit("CD"))
               .when(german_noun, F.lit("NN"))
               .when(proper & plural, F.lit("NNPS"))
               .when(proper, F.lit("NNP"))
               .when(word.endswith("ly"), F.lit("RB"))
               .when(word.endswith("ing"), F.lit("VBG"))
               .when(word.endswith("ed"), F.lit("VBD"))
               .when(word.endswith("s") & ~word.endswith("ss"), F.lit("NNS"))
               .otherwise(F.lit("NN")))


def tokens(text: Column) -> Column:
    """Non-empty whitespace-separated tokens."""
    return F.filter(F.split(text, WHITESPACE_RUN, -1), lambda t: t != F.lit(""))


def _language(lang: str | None) -> Column:
    """The language that the column ``lang`` names: a key of ``WORD_LISTS``, or empty if unknown; English without a column."""
    return F.lit("en") if lang is None else F.when(F.col(lang).isin(*WORD_LISTS), F.col(lang)).otherwise("")


def _previous(toks: Column) -> Column:
    """The token before each one; null before the first."""
    return F.concat(F.array(F.lit(None).cast("string")), F.slice(toks, 1, F.greatest(F.size(toks) - 1, F.lit(0))))


def _token_triples(toks: Column, language: Column) -> Column:
    """array<struct<token, core, previous>> for a token array column: each
    token's core is computed once, and its predecessor comes from the array
    shifted by one place."""
    return F.arrays_zip(toks.alias("token"), F.transform(toks, lambda t: _core(t, language)).alias("core"),
                        _previous(toks).alias("previous"))


def pos_tags(toks: Column, lang: str | None = None) -> Column:
    """array<struct<result: tag, metadata: map(word -> the token without its
    edge punctuation)>>, one element per token in order (the array index is
    the token's position), by the rules of the language that ``lang`` names."""
    def annotate(t):
        return F.struct(_tag(t["token"], t["core"], _language(lang), *_context(t["previous"], _language(lang))).alias("result"),
                        F.create_map(F.lit("word"), t["core"]).alias("metadata"))
    return F.transform(_token_triples(toks, _language(lang)), annotate)


def annotate_tokens(posts: DataFrame, col: str = "text", lang: str | None = None) -> DataFrame:
    """Each post, its text included, with ``pos``: one tag and its metadata per
    token, by the rules of each post's language (``lang``, see ``tag_counts``)."""
    return (posts.withColumn("_tokens", tokens(F.col(col)))
                .withColumn("pos", pos_tags(F.col("_tokens"), lang)).drop("_tokens"))


def tag_counts(posts: DataFrame, col: str = "text", lang: str | None = None) -> DataFrame:
    """How often each word has each tag: ``word, tag, n``.

    The column ``lang`` names each text's language (en, de, fr, es).  Equal
    tokens in a like context have the same tag, so they are counted first, map-side
    before the shuffle, and each is tagged once.
    """
    t = posts.select(_language(lang).alias("language"), tokens(F.col(col)).alias("_t"))
    pairs = t.select("language", F.explode(F.arrays_zip(F.col("_t").alias("token"), _previous(F.col("_t")).alias("previous"))).alias("p"))
    starts, before_noun = _context(F.col("p.previous"), F.col("language"))
    counted = (pairs.select("language", "p.token", starts.alias("starts"), before_noun.alias("before_noun"))
               .groupBy("language", "token", "starts", "before_noun").agg(F.count(F.lit(1)).alias("n"))
               # Exploded, the core is computed once and not again in every branch of the tag.
               .withColumn("word", F.explode(F.array(_core(F.col("token"), F.col("language"))))))
    tag = _tag(*[F.col(c) for c in ("token", "word", "language", "starts", "before_noun")])
    return counted.select("word", tag.alias("tag"), "n").groupBy("word", "tag").agg(F.sum("n").alias("n"))


def proper_noun_counts(posts: DataFrame, col: str = "text", lang: str | None = None) -> DataFrame:
    """How often each word is tagged NNP or NNPS across all posts, by the rules
    of each post's language (``lang``, see ``tag_counts``)."""
    return (tag_counts(posts, col, lang).where(F.col("tag").isin(*PROPER_NOUN_TAGS))
            .groupBy("word").agg(F.sum("n").alias("count")))


def run_annotate_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text")
    return annotate_tokens(posts, lang="lang")


def run_proper_noun_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proper_noun_counts(read_table(spark, tables_dir, "documents"), lang="lang")
