SELECT * FROM later WHERE row_id IN (SELECT row_id_after FROM compared WHERE outcome = 'added')
