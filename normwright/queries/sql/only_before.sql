SELECT * FROM earlier WHERE row_id IN (SELECT row_id_before FROM compared WHERE outcome = 'removed')
