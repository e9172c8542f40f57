"""People whom several archives and the film database record, each on their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions import match_text
from martkit.operators.groups import linked_groups
from martkit.sources.scratch import discard, stored
from martkit.sources.tables import Sources


def _spellings(word: Column) -> Column:
    """What a word has in common with every word that is one character away.

    Structs of text, ``plain`` and ``shorter``.  Two words agree in a text, one side as
    ``plain`` and the other as ``shorter``, just if they are equal or differ by one
    character replaced, added or left out.
    """
    def spelling(text: Column, plain: bool, shorter: bool) -> Column:
        return F.struct(text.alias("text"), F.lit(plain).alias("plain"), F.lit(shorter).alias("shorter"))
    places = F.sequence(F.lit(1), F.length(word))
    without = F.transform(places, lambda p: F.concat(F.substring(word, F.lit(1), p - 1), F.substring(word, p + 1, F.length(word))))
    replaced = F.transform(places, lambda p: F.concat(F.substring(word, F.lit(1), p - 1), F.lit("?"), F.substring(word, p + 1, F.length(word))))
    return F.array_distinct(F.concat(F.array(spelling(word, True, False)), F.transform(without, lambda t: spelling(t, False, True)), F.transform(replaced, lambda t: spelling(t, True, True))))


def _each_word(words: Column) -> Column:
    """Each word of a name beside the others, which keep their order whatever this one is."""
    return F.transform(words, lambda word, at: F.struct(word.alias("word"), F.array_join(F.filter(words, lambda _, i: i != at), " ").alias("rest")))


def link_people(records: DataFrame) -> DataFrame:
    """The person behind each of ``records`` (id, name, year, titles): record_id, person_id, records.

    Two records match if they share a title, their years are equal or one is NULL, and
    their names have the same words, one character aside.  A chain of matches makes one
    person, named after the smallest id.

    Pairs are never built.  Records with one name and year in a title count as one there,
    and each is linked to the smallest it matches, which connects the same people.
    """
    people = records.select("id", "year", F.array_sort(F.split(match_text("name"), " ")).alias("words"), "titles")
    credits = people.where("words[0] <> ''").select("id", "year", "words", F.explode(F.array_distinct("titles")).alias("title")).dropna(subset=["title"])
    credits = stored(credits, "credits")
    alike = ["title", "words", "year"]
    names = stored(credits.groupBy(alike).agg(F.min("id").alias("first"), F.max("id").alias("last")), "names")

    several = names.where("first <> last").select(F.struct(alike).alias("name"), "first")
    same = credits.select(F.struct(alike).alias("name"), "id").join(several, "name").select(F.col("id").alias("a"), F.col("first").alias("b"))

    # names that match have all words but one in common; most names share so much with nobody in the title
    parts = names.select("title", "year", "first", F.explode(_each_word(F.col("words"))).alias("part"))
    parts = parts.select(F.xxhash64("title", "part.rest").alias("others"), "year", "first", "part.word")
    parts = parts.withColumn("sharing", F.count("*").over(Window.partitionBy("others"))).where("sharing > 1")
    spelt = parts.select("others", "year", "first", F.explode(_spellings(F.col("word"))).alias("s")).select("others", "year", "first", "s.*")
    group, year = Window.partitionBy("others", "text"), Window.partitionBy("others", "text", "year")

    def smallest(side: str, among: Window, when: Column) -> Column:
        return F.min(F.when(F.col(side) & when, F.col("first"))).over(among)
    always, unknown = F.lit(True), F.col("year").isNull()
    other = {"plain": "shorter", "shorter": "plain"}
    # one of the same year, one without year, and for a record without year any one
    matches = [F.when(F.col(side), target) for side, across in other.items() for target in (
        smallest(across, year, always), smallest(across, group, unknown), F.when(unknown, smallest(across, group, always)))]
    near = spelt.select(F.col("first").alias("a"), F.array(*matches).alias("matches")).select("a", F.explode("matches").alias("b"))

    groups = linked_groups(same.unionByName(near.where("a <> b")))
    discard(credits, names)
    found = stored(records.select("id").distinct().join(groups.withColumnRenamed("member", "id"), "id", "left").select("id", F.coalesce("first", "id").alias("person_id")), "people")
    sizes = found.groupBy("person_id").agg(F.count("*").alias("records"))
    return found.join(sizes, "person_id").select(F.col("id").alias("record_id"), "person_id", "records")


def person_record_links(spark: SparkSession, root: str) -> DataFrame:
    """Which records of film archives and of the film database are of the same person."""
    s = Sources(spark, root)
    titles = s["title_principals"].select(F.col("nconst").alias("id"), F.col("tconst").alias("title")).distinct()
    known = s["name_basics"].select(F.col("nconst").alias("id"), F.col("primaryName").alias("name"), F.col("birthYear").try_cast("bigint").alias("year"))
    archives = s["person_records"].select(F.col("record_id").alias("id"), "name", F.col("birth_year").alias("year"), "titles")
    credited = titles.groupBy("id").agg(F.collect_set("title").alias("titles"))
    return link_people(archives.unionByName(known.join(credited, "id", "left")))
