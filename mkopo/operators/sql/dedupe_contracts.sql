SELECT contractid AS contract_id, * EXCLUDE (contractid) FROM first_contract
