SELECT * EXCLUDE (outcome) FROM compared WHERE outcome = 'common'
