SELECT * FROM {{extracts}}
