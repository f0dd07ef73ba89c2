-- The target's asset class codes, as one list.
SELECT ['ACOM', 'AHFN', 'AINF', 'APRE', 'ARET', 'CASH', 'CONV', 'EQD', 'EQEM', 'EQI', 'EQLG', 'EQSM', 'FIAB',
        'FIC', 'FIEM', 'FIG', 'FIHY', 'FIIG', 'FIIN', 'FIM', 'FIMB', 'FITIP', 'MLTB', 'OTHR', 'PREF']
