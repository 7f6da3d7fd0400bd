"""Text statistics using built-in Spark functions. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from pyspark.sql import DataFrame

REPEAT_WINDOW = 5

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words within any five in a row that the text has more than once",
    "n_lines": "lines with a word",
    "n_echoed_words": "words that equal the word before them",
    "n_stops": "characters among . , ; : ! ?",
    "n_capitals": "capital letters",
    "n_digits": "digits 0 to 9",
}

_WHITESPACE_CLASS = r"\x20\x09-\x0D"
_POSITION_MASK = (1 << 31) - 1


def with_text_statistics(df: DataFrame) -> DataFrame:
    """Replace ``text``, which must not be null, with the columns listed in `STATISTICS`."""
    passthrough_columns = [name for name in df.columns if name != "text"]
    # Spark evaluates each of these once because the next projection references it multiple times.
    tokenized_df = df.selectExpr(
        "*",
        r"array_remove(split(regexp_replace(text, r'[\x09-\x0D]', ' '), ' '), '') AS words",
        rf"filter(split(text, '\n'), line -> line RLIKE r'[^{_WHITESPACE_CLASS}]') AS lines",
        # Count the rarer characters in this short remainder to avoid rescanning the whole text.
        f"regexp_replace(text, r'[a-z{_WHITESPACE_CLASS}]+', '') AS marks",
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": _count_marks_sql("#*$%&|<>"),
        "n_dup_lines": _count_adjacent_duplicates_sql("sort_array(lines)"),
        "n_repeat_words": _count_repeated_words_sql(),
        "n_lines": "size(lines)",
        "n_echoed_words": _count_adjacent_duplicates_sql("words"),
        "n_stops": _count_marks_sql(".,;:!?"),
        "n_capitals": _count_marks_sql(r"\p{Lu}"),
        "n_digits": _count_marks_sql("0-9"),
    }
    return tokenized_df.selectExpr(
        *passthrough_columns,
        *(f"bigint({count_exprs[name]}) AS {name}" for name in STATISTICS),
    )


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` in `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _count_marks_sql(character_class: str) -> str:
    return f"length(regexp_replace(marks, r'[^{character_class}]+', ''))"


def _count_adjacent_duplicates_sql(array_sql: str) -> str:
    """Build SQL that counts the elements equal to their predecessor."""
    return _let_sql(
        "list", array_sql, "size(filter(list, (item, i) -> item = get(list, i - 1)))"
    )


def _filter_duplicate_keys_sql(array_sql: str, key_template: str) -> str:
    """Build SQL that keeps elements with duplicate keys. In `key_template`, ``{}`` is the element."""
    current_key, prev_key, next_key = map(
        key_template.format, ("item", "get(ranked, i - 1)", "get(ranked, i + 1)")
    )
    body = f"filter(ranked, (item, i) -> {current_key} = {prev_key} OR {current_key} = {next_key})"
    return _let_sql("ranked", f"sort_array({array_sql})", body)


def _count_repeated_words_sql() -> str:
    """Build SQL that counts the words covered by repeated n-grams.

    Sorting the n-gram hashes, with positions packed into their low bits, finds the few candidates.
    Only these are built as strings and compared, so the count is exact despite hash collisions.
    """
    ngram_sql = ", ".join(f"words[at + {offset}]" for offset in range(REPEAT_WINDOW))
    hashes_sql = f"""transform(sequence(0, size(words) - {REPEAT_WINDOW}),
                           at -> xxhash64({ngram_sql}) & {~_POSITION_MASK}L | at)"""
    candidate_starts_sql = f"transform({_filter_duplicate_keys_sql(hashes_sql, 'shiftright({}, 31)')}, hash -> int(hash & {_POSITION_MASK}))"
    candidates_sql = f"transform({candidate_starts_sql}, at -> struct(concat_ws(' ', {ngram_sql}) AS text, at AS at))"
    coverage_sql = f"""aggregate(
        transform(starts, (at, i) -> least({REPEAT_WINDOW}, get(starts, i + 1) - at)),
        0, (total, more) -> total + more)"""
    count_sql = _let_sql(
        "starts",
        f"sort_array({_filter_duplicate_keys_sql(candidates_sql, '{}.text')}.at)",
        coverage_sql,
    )
    return f"IF(size(words) <= {REPEAT_WINDOW}, 0, {count_sql})"
