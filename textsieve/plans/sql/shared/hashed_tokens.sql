-- From texts(text): each text's tokens without stop words, and their signed MurmurHash3-x86-32.
${stop_words},
text_tokens AS (
    SELECT text_id, token, count(*) AS uses
    FROM (SELECT md5(text) AS text_id, unnest(${token_list}) AS token FROM (SELECT DISTINCT text FROM texts))
    WHERE token NOT IN (SELECT token FROM stop_words)
    GROUP BY ALL
),
murmur_words AS (
    SELECT token, strlen(token) AS bytes, list_transform(
        regexp_extract_all(hex(encode(token)) || '00000000', '.{8}'),
        lambda word: ('0x' || word[7:8] || word[5:6] || word[3:4] || word[1:2])::UBIGINT
            * 3432918353::UBIGINT % 4294967296::UBIGINT
    ) AS words
    FROM (SELECT DISTINCT token FROM text_tokens)
),
murmur_mixed AS (
    SELECT token, bytes, list_transform(
        words, lambda k: ((k::HUGEINT * 32768) % 4294967296 + k // 131072) * 461845907 % 4294967296
    ) AS words
    FROM murmur_words
),
murmur_body AS (
    SELECT token, xor(xor(list_reduce(
        list_prepend(42::HUGEINT, words[:bytes // 4]),
        lambda h, k: (((xor(h, k) * 8192) % 4294967296 + xor(h, k) // 524288) * 5 + 3864292196)
            % 4294967296
    ), words[bytes // 4 + 1]), bytes) AS h
    FROM murmur_mixed
),
token_hashes AS (
    SELECT token, (CASE WHEN h3 >= 2147483648 THEN h3 - 4294967296 ELSE h3 END)::BIGINT AS hash
    FROM (
        SELECT
            token,
            xor(h, h // 65536) * 2246822507 % 4294967296 AS h1,
            xor(h1, h1 // 8192) * 3266489909 % 4294967296 AS h2,
            xor(h2, h2 // 65536) AS h3
        FROM murmur_body
    )
),
hashed_tokens AS (
    SELECT *, ((hash % 10000 + 10000) % 10000)::INT AS bucket
    FROM text_tokens JOIN token_hashes USING (token)
)
