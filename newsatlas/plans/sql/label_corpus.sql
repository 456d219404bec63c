-- War headlines labelled WAR with headline and summary joined.
SELECT row_no, 'WAR' AS category, concat_ws(' ', headlines, summary) AS text FROM war_headlines
