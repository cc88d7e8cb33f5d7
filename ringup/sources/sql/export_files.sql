-- Each export file with its records, its header keys and the required keys that it lacks.
SELECT
    export_id, file_name, received_at,
    regexp_extract_all(regexp_replace(body, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS records,
    [lower(regexp_replace(name, '[^A-Za-z0-9]', '', 'g'))
        FOR name IN regexp_extract_all(records[1] || ',', '((?:"[^"]*"|[^",])*),', 1)] AS header,
    ['orderid', 'deliverydate', 'storelocation', 'upcplu', 'qty', 'item', 'isredelivered',
        'marketplaceonlineprice', 'marketplaceonlinerevenue', 'fulfilleditemtype'] AS required
FROM order_exports
