SELECT * FROM nj_flags
