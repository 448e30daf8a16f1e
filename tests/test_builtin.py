"""Tests for the built-in language detector and emoji names. The example comments are synthetic."""

import unicodedata
from collections import Counter

import regex
from pyspark.sql import functions as F

from tests.builders import make_page_chain, collect_sorted, thread
from tests.comparison import QUERIES, run_duckdb_query
from threadmill import cli
from threadmill.functions.unicode_emoji import UnicodeEmoji
from threadmill.models.builtin import build_default_detector
from threadmill.queries.sql_terms import TAGGED_THREAD_CTES, build_tokens_expr
from threadmill.sources.tables import Table

COMMENTS = {
    "Who else is still listening to this in the middle of the night?": "en",
    "amazing editing, absolutely beautiful": "en",
    "Beyoncé and Pokémon in one café, that's wild": "en",
    "Das Lied erinnert mich an meine Kindheit, vielen Dank dafür": "de",
    "No puedo creer que hayan pasado diez años desde esta canción": "es",
    "Je n'arrive pas à croire que ça fait déjà dix ans": "fr",
    "Non riesco a smettere di ascoltare questa canzone": "it",
    "Não acredito que já passaram dez anos dessa música": "pt",
    "Ik kan niet geloven dat dit al tien jaar geleden is": "nl",
    "Nie mogę uwierzyć, że minęło już dziesięć lat": "pl",
    "Bu şarkıyı her gün dinliyorum, çok güzel": "tr",
    "Lagu ini enak banget, aku dengar setiap hari": "id",
    "Jag kan inte sluta lyssna på den här låten": "sv",
    "Bài hát này hay quá, tôi nghe mỗi ngày": "vi",
    "Не могу поверить, что прошло уже десять лет": "ru",
    "Це дуже гарна пісня, дякую": "uk",
    "Τι όμορφο τραγούδι": "el",
    "هذه الأغنية جميلة جدا": "ar",
    "यह गाना बहुत अच्छा है": "hi",
    "この曲は本当に最高です": "ja",
    "这首歌真的很好听": "zh",
    "이 노래 정말 좋아요": "ko",
    "xkcd": "unknown",
    "12:30 ×÷ ٣ 👍🏽": "unknown",
    "": "unknown",
}

EMOJI_NAME_CASES = {
    "so good😂😂!": "so good:face_with_tears_of_joy::face_with_tears_of_joy:!",
    "❤ ❤️ ©": ":heavy_black_heart: :heavy_black_heart: :copyright_sign:",
    "👍🏽👍": ":thumbs_up_sign+medium_skin_tone::thumbs_up_sign:",
    "👩🏿‍🚀": ":woman+dark_skin_tone+rocket:",
    "🏳️‍🌈": ":waving_white_flag+rainbow:",
    "🇩🇪🇧🇷🇩": ":flag_de::flag_br:🇩",
    "🏴\U000e0067\U000e0062\U000e0077\U000e006c\U000e0073\U000e007f🏴": ":flag_gbwls::waving_black_flag:",
    "17️⃣ #⃣ #1 *2": "1:keycap_7: :keycap_#: #1 *2",
    "é → 漢‍\n😂‍x": "é → 漢‍\n:face_with_tears_of_joy:‍x",
    "🔥" + "‍🔥" * 5000: ":" + "+".join(["fire"] * 5001) + ":",
    "": "",
}


def test_detects_language_of_typical_comments(spark, make):
    comments = make.columns(comment=list(COMMENTS)).repartition(1)
    assert (
        dict(
            collect_sorted(
                build_default_detector(spark).tag(comments), "comment", "lang"
            )
        )
        == COMMENTS
    )


def test_replaces_emoji_sequence_with_one_name_and_preserves_other_text(make):
    texts = make.columns(text=list(EMOJI_NAME_CASES)).repartition(1)
    assert (
        dict(collect_sorted(texts, "text", UnicodeEmoji().replace(F.col("text"))))
        == EMOJI_NAME_CASES
    )


def test_replaces_single_code_point_emoji_with_unicode_name(make):
    named_chars = "".join(
        char for char in map(chr, range(0x20000)) if unicodedata.name(char, None)
    )
    emoji_chars = regex.findall(r"(?!\p{Emoji_Component})\p{Emoji}", named_chars)
    replace_expr = UnicodeEmoji().replace(F.concat(F.lit("a"), "text"))
    actual = collect_sorted(
        make.columns(text=emoji_chars).repartition(1), "text", replace_expr
    )
    assert len(actual) > 1300
    assert actual == [
        (char, f"a:{unicodedata.name(char).lower().replace(' ', '_')}:")
        for char in emoji_chars
    ]


def test_detector_agrees_with_independent_reference_model(spark, data_root):
    sample_dir = str(data_root / "sf0.1")
    agreement_counts = Counter()
    rows = sorted(QUERIES["prepare_text_without_setup"](spark, sample_dir).collect())
    columns = f"video_id, page_no, item_no, comment, lang, len({build_tokens_expr('comment')})"
    expected = sorted(
        run_duckdb_query(
            f"WITH {TAGGED_THREAD_CTES} SELECT {columns} FROM tagged WHERE in_chain",
            sample_dir,
        )
    )
    assert [row[:4] for row in rows] == [row[:4] for row in expected]
    for row, (*_, lang, n_words) in zip(rows, expected):
        assert (row.model_text is not None) == (row.lang == "en") and (
            n_words or row.lang == "unknown"
        )
        agreement_counts[lang == "en", row.lang == lang] += (
            n_words >= 5 and lang != "unknown"
        )
    for is_english in (True, False):
        assert agreement_counts[is_english, True] >= 0.9 * (
            agreement_counts[is_english, True] + agreement_counts[is_english, False]
        )


def test_cli_falls_back_to_builtin_detector_and_emoji_names(
    spark, make, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    threads = [thread("this is so good 🔥", likeCount=3), thread("das ist sehr gut")]
    make.file(
        tmp_path / "thread_pages.parquet", "thread_pages", make_page_chain("v", threads)
    )
    make.file(
        tmp_path / "video_id_lines.parquet",
        "video_id_lines",
        [{"line_no": 1, "line": "v"}],
    )

    def run_command(table, *args):
        cli.main([*args, "--data", str(tmp_path), "--output", str(tmp_path / "out")])
        return Table(spark, str(tmp_path / "out" / table)).read()

    assert collect_sorted(
        run_command("texts", "prepare"), "model_text", "like_count"
    ) == [("this is so good :fire:", 3)]
    report = Table(spark, str(tmp_path / "out/language_report")).read()
    assert collect_sorted(report, "lang_rank", "lang") == [(1, "en"), (2, "de")]
    for name, table in zip(("model_classes", "model_weights"), make.plain_models()):
        table.filter("task != 'language'").write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert collect_sorted(run_command("comments", "collect"), "comment") == [
        "this is so good 🔥"
    ]
    labeled = run_command(
        "results", "label", "--comments", str(tmp_path / "out/comments")
    )
    assert collect_sorted(labeled, "comment") == ["this is so good :fire:"]
