-- Each code cluster the jobs use: its code count and, for drug clusters, codes missing from the dictionary.
with required(cluster_id) as (
  values ('DIAB_DX'), ('DIAB_RES'), ('DIAB_T1'), ('DIAB_T2'), ('AF_DX'), ('AF_RES'), ('HF_DX'),
         ('HF_RES'), ('HYP_DX'), ('HYP_RES'), ('DEP_DX'), ('DEP_RES'), ('PALL_DX'), ('PALL_NI'),
         ('CHD_DX'), ('STROKE_DX'), ('DEM_DX'), ('AST_DX'), ('AST_RES'), ('AST_DRUG'), ('SMI_DX'),
         ('SMI_RES'), ('LITHIUM_DRUG'), ('CKD_DX'), ('CKD_12'), ('CKD_RES'), ('COPD_DX'),
         ('COPD_RES'), ('NDH_DX'), ('PREG'), ('DELIV'), ('SYS_BP'), ('SYS_BP_HOME'), ('DIA_BP'),
         ('DIA_BP_HOME'), ('BMI_VAL'), ('WEIGHT'), ('HEIGHT'), ('HBA1C_IFCC'), ('HBA1C_DCCT'),
         ('EGFR'), ('ACR'), ('CHOL'), ('ALT'), ('SMOK_CURR'), ('SMOK_EX'), ('SMOK_NEVER'),
         ('ETH_WHITE'), ('ETH_ASIAN'), ('ETH_BLACK'), ('ETH_MIXED'), ('ETH_OTHER'), ('ETH_NS'),
         ('OPT_DISSENT'), ('OPT_WITHDRAW'), ('CERV_SCR'), ('CERV_UNS'), ('HLTH_CHK'), ('FLU_GIVEN'),
         ('FLU_DECL')
), codes as (
  select distinct upper(trim(cluster_id)) as cluster_id, code from codeset
), per as (
  select c.cluster_id, count(distinct c.code) as n_codes,
    count(distinct c.code) filter (where c.cluster_id like '%\_DRUG' escape '\'
                                     and d.snomed_code is null) as missing_drug_codes
  from codes c left join (select distinct snomed_code from drug_dictionary) d
    on d.snomed_code = c.code
  group by c.cluster_id
)
select r.cluster_id, coalesce(p.n_codes, 0) as n_codes,
  coalesce(p.missing_drug_codes, 0) as missing_drug_codes,
  coalesce(p.n_codes, 0) > 0 and coalesce(p.missing_drug_codes, 0) = 0 as passed
from required r left join per p using (cluster_id)
