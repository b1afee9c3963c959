SELECT contractid, count(*)::BIGINT AS copies,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_pos) FROM contract_rows x
                              WHERE x.contractid = r.contractid))::BIGINT AS versions,
       (list(company ORDER BY _pos))[1] AS kept_company
FROM contract_rows r
GROUP BY contractid HAVING count(*) > 1
