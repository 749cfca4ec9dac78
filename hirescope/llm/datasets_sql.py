"""DuckDB reference queries over a `documents` view for the datasets with exact results."""

LINE_DEDUP = r"""
with lines as (
    select doc_id, unnest(parts) as line, generate_subscripts(parts, 1) as number
    from (select doc_id, string_split(coalesce(text, ''), chr(10)) as parts from documents)
),
keyed as (
    select *,
        translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as line_key
    from lines
),
judged as (
    select *,
        length(line_key) >= 10 and doc_id > min(doc_id) over (partition by line_key) as dropped
    from keyed
)
select doc_id, count(*) as n_lines, count(*) filter (where dropped) as n_dropped,
    sha256(coalesce(string_agg(line, chr(10) order by number) filter (where not dropped), ''))
        as kept_sha256
from judged
group by doc_id
"""

QUALITY_RULES = r"""
with parts as (
    select doc_id, body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') as words,
        [line for line in string_split(body, chr(10))
            if regexp_matches(line, '[^\x20\x09-\x0D]')] as lines
    from (select doc_id, coalesce(text, '') as body from documents)
),
windows as (
    select doc_id, place,
        word || ' ' || lead(word, 1) over along || ' ' || lead(word, 2) over along as phrase
    from (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from parts)
    window along as (partition by doc_id order by place)
),
repeated as (
    select doc_id, place from windows
    where phrase is not null
    qualify count(*) over (partition by doc_id, phrase) > 1
),
covered as (
    select doc_id, count(distinct word) as n_repeat_words
    from (select doc_id, unnest([place, place + 1, place + 2]) as word from repeated)
    group by doc_id
),
measured as (
    select doc_id,
        len(words) as n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) as n_symbols,
        len(lines) - len(list_distinct(lines)) as n_dup_lines,
        coalesce(n_repeat_words, 0) as n_repeat_words,
        len(lines) as n_lines,
        len([word for word in words if regexp_matches(word, '\pL')]) as n_letter_words,
        len(regexp_extract_all(body, '\p{Lu}')) as n_capitals,
        len([line for line in lines
            if regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦][\x20\x09-\x0D]')]) as n_bullet_lines,
        len([line for line in lines
            if regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) as n_ellipsis_lines,
        len(string_split(body, chr(65533))) - 1 as n_replacements
    from parts left join covered using (doc_id)
),
ruled as (
    select *,
        n_words < 50 as too_short,
        100 * n_repeat_words > 50 * n_words as repeated_phrases,
        100 * n_symbols > 10 * n_words as symbols,
        100 * n_dup_lines > 30 * n_lines as repeated_lines,
        word_chars not between 3 * n_words and 10 * n_words as odd_word_length,
        100 * n_letter_words < 80 * n_words as few_words_with_letters,
        100 * n_capitals > 50 * word_chars as shouting,
        100 * n_bullet_lines > 90 * n_lines as bullet_list,
        100 * n_ellipsis_lines > 30 * n_lines as teasers,
        100 * n_replacements > word_chars as broken_encoding,
        n_words > 100000 as too_long
    from measured
)
select doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    too_short or repeated_phrases as base_failed,
    not (too_short or repeated_phrases or symbols or few_words_with_letters or shouting
            or broken_encoding)
        and repeated_lines::int + odd_word_length::int + bullet_list::int + teasers::int
            + too_long::int <= 1 as kept,
    (too_short::int + 2 * repeated_phrases::int + 4 * symbols::int + 8 * repeated_lines::int
        + 16 * odd_word_length::int + 32 * few_words_with_letters::int + 64 * shouting::int
        + 128 * bullet_list::int + 256 * teasers::int + 512 * broken_encoding::int
        + 1024 * too_long::int)::bigint as failure_bits,
    3 as policy_version
from ruled
"""

EXACT_DEDUP = r"""
with contents as (
    select doc_id, length(coalesce(text, '')) as code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') as content
    from documents
)
select doc_id,
    first_value(doc_id) over claims as keep_id,
    count(*) over (partition by content) as group_size,
    row_number() over claims = 1 as kept,
    sha256(content) as text_sha256
from contents
window claims as (partition by content order by code_points desc, doc_id)
"""
