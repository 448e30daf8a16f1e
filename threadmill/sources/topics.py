"""The search phrases used when no topic table is given."""

from pyspark.sql import DataFrame, SparkSession

from threadmill.schemas import TABLE_SCHEMAS

DEFAULT_CATEGORY = "News"

# The default search phrases by category.
DEFAULT_TOPICS = {
    "Funny": (
        "Viral Video",
        "Challenge Video",
        "Funny Clip",
        "Meme Compilation",
        "TikTok Compilation",
        "Funny Shorts",
    ),
    "Tech": (
        "Gadget Review",
        "Smartphone Review",
        "Software Tutorial",
        "Gaming Let's Play",
        "Game Walkthrough",
        "Game Tutorial",
        "Tech News",
        "Startup Presentation",
        "Technology Updates",
    ),
    "Education": (
        "Tutorial Video",
        "How-to Video",
        "Instruction Video",
        "Physics Experiment",
        "Biology Channel",
        "Technology Knowledge",
        "Learn Languages",
        "Language Learning",
        "Vocabulary Tutorial",
        "History Documentary",
        "Historical Documentary",
        "Documentary Channel",
    ),
    "Entertainment": (
        "Music Video",
        "Pop Song Video",
        "Top Charts 2025",
        "Movie Trailer",
        "TV Series Trailer",
        "Blockbuster Trailer",
        "Comedy Sketch",
        "Stand-up Comedy",
        "Funny Videos",
        "Gaming Let's Play",
        "Funny Gaming Moments",
        "Game Clips",
    ),
    "Sport": (
        "Sports Highlight",
        "Sports Live Clip",
        "Goal Video",
        "Training Tutorial",
        "Fitness Exercise",
        "Workout Video",
        "Sports Analysis",
        "Game Commentary",
        "Tactics Video",
    ),
    "Lifestyle": (
        "Daily Vlog",
        "YouTuber Vlog",
        "Lifestyle Vlog",
        "Travel Adventure",
        "Travel Vlog",
        "Backpacking Video",
        "Fitness Training",
        "Nutrition Tips",
        "Health Video",
        "Fashion Tips",
        "Beauty Tutorial",
        "Fashion Haul",
    ),
    "News": (
        "News Clip",
        "Breaking News",
        "Daily News",
        "Talk Show Highlights",
        "Political Debate",
        "Discussion Show",
        "Political Analysis",
        "Political Commentary",
        "Opinion Video",
        "NGO Video",
        "Activism Channel",
        "Charity Video",
    ),
}


def default_topics(spark: SparkSession) -> DataFrame:
    """Return the default search phrases as a DataFrame with the ``search_topics`` schema."""
    topic_rows = [
        (category, topic)
        for category, topics in DEFAULT_TOPICS.items()
        for topic in topics
    ]
    return spark.createDataFrame(
        [(index, *row) for index, row in enumerate(topic_rows)],
        TABLE_SCHEMAS["search_topics"],
    )
