SELECT build_id, lg_id, line_no,
       replace(cell[1], 'Error key: ', '') AS error_key,
       replace(cell[2], 'Request name: ', '') AS request_name,
       replace(cell[3], 'Method: ', '') AS method,
       replace(cell[4], 'Response code: ', '') AS response_code,
       replace(cell[5], 'URL: ', '') AS url,
       replace(cell[6], 'Error message: ', '') AS message,
       replace(cell[7], 'Request params: ', '') AS params,
       replace(cell[8], 'Headers: ', '') AS headers,
       replace(cell[9], 'Response body: ', '') AS body,
       len(cell) >= 18 AS complete
FROM (SELECT *, string_split(line, chr(9)) || repeat(['not_found'], 9) AS cell FROM error_log_lines WHERE line <> '')
