-- The rows of course_mix_clusters, without the cluster.
SELECT Course_ID, COLUMNS(* EXCLUDE Course_ID) / (UGrad + Grad + NonDegree + XReg + VUS + Employee)
FROM (
    SELECT Course_ID, sum(greatest(COLUMNS('^(UGrad|Grad|NonDegree|XReg|VUS|Employee)$'), 0))
    FROM windowed
    GROUP BY Course_ID
)
WHERE UGrad + Grad + NonDegree + XReg + VUS + Employee > 0
