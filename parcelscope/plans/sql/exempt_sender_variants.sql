-- Sender names that spell an exempt sender differently.
SELECT sender AS raw_sender,
       upper(regexp_replace(regexp_replace(sender, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS canonical,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT waybill) AS BIGINT) AS waybills
FROM sender
WHERE upper(regexp_replace(regexp_replace(sender, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
          IN ('OPAY', 'FAIRMONEY', 'KUDA', 'CARBON', 'OPAY AGENT')
  AND sender NOT IN ('OPAY', 'FAIRMONEY', 'KUDA', 'CARBON', 'OPAY AGENT')
GROUP BY 1, 2
