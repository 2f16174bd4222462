WITH files AS (
    SELECT DISTINCT file_path, file_modified_at, try(decode(content)) AS text
    FROM raw_documents WHERE file_path ILIKE '%.txt'
), split AS (
    SELECT
        *,
        string_split(replace(regexp_replace(text, '^\x{FEFF}', ''), chr(13) || chr(10), chr(10)), chr(12)) AS pages,
        flatten(list_transform(
            pages, lambda page: regexp_split_to_array(chr(10) || page || chr(10), '\n([ \t]*\n)+')
        )) AS blocks,
        list_filter(list_transform(blocks, lambda block: trim(block, chr(10))), lambda block: block != '') AS elements
    FROM files
)
SELECT
    file_path,
    file_modified_at,
    coalesce(array_to_string(elements, chr(10) || chr(10)), '') AS full_text,
    CAST(coalesce(len(elements), 0) AS INTEGER) AS element_count,
    CASE WHEN text != '' THEN CAST(len(pages) AS INTEGER) END AS page_count,
    CASE WHEN text = '' THEN 'empty file' WHEN text IS NULL THEN 'invalid UTF-8' END AS parse_error
FROM split
