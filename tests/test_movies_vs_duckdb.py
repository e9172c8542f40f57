"""Movie jobs against their DuckDB statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from martkit.plans import audits, movie_exports, movie_mart, movie_reports
from martkit.plans.sql import load
from tests.compare import same_rows
from tests.conftest import data_dir

JOBS = {
    "stage_movie_sources": movie_mart.stage_movie_sources,
    "build_title": movie_mart.build_title_job,
    "conform_name_basics": movie_mart.conform_name_basics_job,
    "dedupe_principals": movie_mart.dedupe_principals_job,
    "dedupe_bollywood_films": movie_mart.dedupe_films_job,
    "prune_orphans": movie_mart.prune_orphans_job,
    "build_mart": movie_mart.build_mart,
    "duplicate_key_audit": audits.duplicate_key_audit,
    "orphan_audit": audits.orphan_audit,
    "key_uniqueness_report": audits.key_uniqueness_report,
    "actor_name_split": movie_exports.actor_name_split,
    "actress_debut_names": movie_exports.actress_debut_names,
    "person_name_split": movie_exports.person_name_split,
    "film_release_dates": movie_exports.film_release_dates,
    "genre_dimension": movie_exports.genre_dimension_job,
    "genre_bridge": movie_exports.genre_bridge_job,
    "genre_pairs_export": movie_exports.genre_pairs_export,
    "rating_by_type": movie_reports.rating_by_type,
    "rating_by_region": movie_reports.rating_by_region,
    "rating_over_time": movie_reports.rating_over_time,
    "rating_by_actress": movie_reports.rating_by_actress,
    "rating_by_director": movie_reports.rating_by_director,
    "rating_by_month": movie_reports.rating_by_month,
    "rating_by_genre": movie_reports.rating_by_genre,
    "top_regions_by_votes": movie_reports.top_regions_by_votes,
    "top_regions_by_rating": movie_reports.top_regions_by_rating,
    "director_first_year": movie_reports.director_first_year,
    "height_histogram": movie_reports.height_histogram,
    "debut_match_counts": movie_reports.debut_match_counts,
    "prolific_directors": movie_reports.prolific_directors,
    "longest_series": movie_reports.longest_series,
    "rating_by_adult_flag": movie_reports.rating_by_adult_flag,
    "top_rated_shorts": movie_reports.top_rated_shorts,
    "actor_episode_credits": movie_reports.actor_episode_credits,
    "french_alias_credits": movie_reports.french_alias_credits,
    "above_type_average": movie_reports.above_type_average,
    "social_debut_films": movie_reports.social_debut_films,
    "cast_membership": movie_reports.cast_membership,
    "rating_date_correlation": movie_reports.rating_date_correlation,
    "count_distinct_name_pairs": movie_reports.count_distinct_name_pairs,
    "derived_output_audit": audits.derived_output_audit,
    "publish_report_views": movie_reports.publish_report_views,
    "rating_by_decade": movie_reports.rating_by_decade,
    "director_credits": movie_reports.director_credits,
    "alias_language_coverage": movie_reports.alias_language_coverage,
    "credit_concentration": movie_reports.credit_concentration,
    "episodes_per_season": movie_reports.episodes_per_season,
    "known_for_dangling": audits.known_for_dangling,
    "writer_director_overlap": movie_reports.writer_director_overlap,
}


def test_one_pass_genre_report_equals_joined_report(spark):
    """The flagship's one-pass plan returns exactly the dimension-and-bridge report."""
    m = movie_mart.MovieSources(spark, data_dir("sf0.01"))
    title = m.title
    joined = movie_reports.run_report(spark, "rating_by_genre", genre=movie_exports.genre_dimension(title),
                                      bridge=movie_exports.genre_bridge(title), title=title)
    fast = movie_reports.genre_ratings(title)
    ok, missing, extra = same_rows(fast.collect(), joined.collect())
    assert ok, (missing, extra)
