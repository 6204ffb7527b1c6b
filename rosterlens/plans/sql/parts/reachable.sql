-- Each node of `links`, which holds both directions and every node's loop, with the lowest node it reaches.
WITH RECURSIVE reach(node, root) AS (
    SELECT a, a FROM links GROUP BY a HAVING a = min(b)
    UNION
    SELECT b, root FROM reach JOIN links ON a = node WHERE b > root
)
SELECT node, min(root) AS root FROM reach GROUP BY node
