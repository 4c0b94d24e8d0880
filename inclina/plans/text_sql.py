"""Sentence splitting in DuckDB SQL."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

TAGGED_SENTENCES = f"""
    SELECT text_id, generate_subscripts(sentences, 1)::INT AS sentence_no,
           unnest(sentences) AS sentence
    FROM (
        SELECT text_id, list_filter(
            list_transform(string_split_regex(tagged, '[，。！？、‘’“”]/[bems]'),
                           lambda s: regexp_replace(s, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')),
            lambda s: s <> '') AS sentences
        FROM tagged_text)"""
