-- The five codes of the enclosing row.
SELECT CASE career WHEN 'beginner' THEN 0 WHEN 'expert' THEN 2 ELSE 1 END AS career_enc,
       answers[1] AS finish1_enc, answers[2] AS finish2_enc, answers[3] AS finish3_enc,
       CASE condition_status WHEN '위험' THEN 0 WHEN '좋음' THEN 2 ELSE 1 END AS condition_enc
FROM (SELECT [CASE WHEN answer IN ('적었다', '전혀 아니다', '적게') THEN 0
                   WHEN answer IN ('많았다', '매우 그렇다', '더 많이') THEN 2
                   ELSE 1 END
              FOR answer IN [finish1, finish2, finish3]] AS answers)
