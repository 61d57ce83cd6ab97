WITH ${calls}
SELECT
    class AS label, support, predicted,
    coalesce(correct / nullif(predicted, 0), 0) AS class_precision,
    coalesce(correct / nullif(support, 0), 0) AS class_recall,
    coalesce(2 * correct / nullif(support + predicted, 0), 0) AS f1
FROM (
    SELECT
        class,
        count(*) FILTER (label = class) AS support,
        count(*) FILTER (prediction = class) AS predicted,
        count(*) FILTER (label = class AND prediction = class) AS correct
    FROM (VALUES (0), (1)) AS classes(class) LEFT JOIN judged_calls ON true
    GROUP BY class
)
