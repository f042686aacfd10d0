"""DuckDB reference SQL for the evaluation queries."""

from scanprep.queries.study_sql import IS_LEFT_EYE, IS_RIGHT_EYE

_KEY = "run_name, epoch, split_name"

# Defines the `scored` CTE: valid rows with y_pred, probs, loss and the rank of the true class (`place`).
SCORED_OUTPUTS = """
valid AS (
    SELECT * REPLACE (CAST(logits AS DOUBLE[]) AS logits), CAST(list_max(logits) AS DOUBLE) AS peak
    FROM model_outputs
    WHERE y_true BETWEEN 0 AND 19 AND len(logits) = 20 AND len([x FOR x IN logits IF isfinite(x)]) = 20),
weighed AS (SELECT *, list_sum([exp(x - peak) FOR x IN logits]) AS mass, logits[y_true + 1] AS own FROM valid),
scored AS (
    SELECT *, CAST(list_position(logits, peak) - 1 AS INTEGER) AS y_pred,
           [exp(x - peak) / mass FOR x IN logits] AS probs, peak - own + ln(mass) AS loss,
           1 + len([x FOR x IN logits IF x > own]) + len([x FOR x IN logits[1:y_true] IF x = own]) AS place
    FROM weighed)"""

_PER_CLASS = f"""{SCORED_OUTPUTS},
against_rest AS (
    SELECT {_KEY}, y_true, y_pred, CAST(unnest(range(20)) AS INTEGER) AS class_index,
           CAST(unnest(probs) AS FLOAT) AS score
    FROM scored),
counts AS (
    SELECT {_KEY}, class_index,
           count(*) FILTER (y_true = class_index AND y_pred = class_index) AS tp,
           count(*) FILTER (y_true <> class_index AND y_pred = class_index) AS fp,
           count(*) FILTER (y_true = class_index AND y_pred <> class_index) AS fn,
           count(*) FILTER (y_true <> class_index AND y_pred <> class_index) AS tn
    FROM against_rest GROUP BY ALL),
measures AS (
    SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
           coalesce(tp / nullif(tp + fn, 0), 0) AS sensitivity,
           coalesce(tn / nullif(tn + fp, 0), 0) AS specificity,
           coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", sqrt(sensitivity * specificity) AS g_mean,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
           coalesce((tp * tn - fp * fn)
                    / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc
    FROM counts),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY {_KEY}, class_index ORDER BY score)
              + (count(*) OVER (PARTITION BY {_KEY}, class_index, score) - 1) / 2 AS mid_rank
    FROM against_rest),
areas AS (
    SELECT {_KEY}, class_index, count(*) FILTER (y_true = class_index) AS positives,
           count(*) - positives AS negatives,
           (sum(mid_rank) FILTER (y_true = class_index) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM ranked GROUP BY {_KEY}, class_index)"""

DECODED_LOGITS = f"""
WITH {SCORED_OUTPUTS}
SELECT filename, {_KEY}, y_true, y_pred, probs, [CAST(i = y_true AS INTEGER) FOR i IN range(20)] AS one_hot
FROM scored"""

CONFUSION_MATRIX = f"""
WITH {SCORED_OUTPUTS},
cells AS (SELECT *, CAST(unnest(range(400)) AS INTEGER) AS cell FROM (SELECT DISTINCT {_KEY} FROM scored)),
grid AS (SELECT {_KEY}, cell // 20 AS y_true, cell % 20 AS y_pred FROM cells),
counts AS (
    SELECT {_KEY}, y_true, y_pred, count(filename) AS n
    FROM grid LEFT JOIN scored USING ({_KEY}, y_true, y_pred) GROUP BY ALL),
shares AS (
    SELECT *, greatest(sum(n) OVER (PARTITION BY {_KEY}, y_true), 1) AS row_total,
           (SELECT list(class_name ORDER BY class_name) FROM model_head) AS class_names
    FROM counts)
SELECT {_KEY}, y_true, y_pred, class_names[y_true + 1] AS true_label, class_names[y_pred + 1] AS predicted_label,
       n, n / row_total AS rate,
       printf('%d (%.1f%%)', n, (2000 * n + row_total) // (2 * row_total) / 10) AS caption
FROM shares"""

PER_CLASS_METRICS = f"WITH {_PER_CLASS} SELECT * FROM measures"

ROC_AUC = f"WITH {_PER_CLASS} SELECT *, avg(auc) OVER (PARTITION BY {_KEY}) AS macro_auc FROM areas"

METRIC_REPORT = f"""
WITH {_PER_CLASS},
overall AS (
    SELECT {_KEY}, count(*) AS n, avg(loss) AS loss, avg(CAST(place <= 1 AS INTEGER)) AS top1,
           avg(CAST(place <= 2 AS INTEGER)) AS top2
    FROM scored GROUP BY ALL),
means AS (
    SELECT {_KEY}, avg(accuracy) AS accuracy, avg(sensitivity) AS sensitivity, avg(specificity) AS specificity,
           avg("precision") AS "precision", avg(g_mean) AS g_mean, avg(f1) AS f1, avg(mcc) AS mcc,
           avg(auc) AS auc
    FROM measures JOIN areas USING ({_KEY}, class_index) GROUP BY ALL)
SELECT * FROM overall JOIN means USING ({_KEY})"""

ACCURACY_SCORES = f"""
WITH {SCORED_OUTPUTS}
SELECT {_KEY}, count(*) AS n, avg(CAST(y_true = y_pred AS INTEGER)) AS subset_accuracy,
       avg(CAST(y_true <> y_pred AS INTEGER)) AS hamming_loss, 1 - hamming_loss AS hamming_accuracy,
       avg(len(list_intersect([y_true], [y_pred])) / list_unique([y_true, y_pred])) AS sample_accuracy,
       list_sort(list(DISTINCT y_pred)) AS predicted_classes
FROM scored GROUP BY {_KEY}"""

LOSS_HISTORY = f"""
WITH {SCORED_OUTPUTS}
SELECT run_name, epoch, count(*) FILTER (split_name = 'train') AS n_train,
       count(*) FILTER (split_name = 'val') AS n_val, avg(loss) FILTER (split_name = 'train') AS train_loss,
       avg(loss) FILTER (split_name = 'val') AS val_loss
FROM scored WHERE split_name IN ('train', 'val') GROUP BY ALL"""

BEST_EPOCHS = f"""
WITH {SCORED_OUTPUTS},
epochs AS (
    SELECT run_name, epoch, avg(CAST(place <= 1 AS INTEGER)) FILTER (split_name = 'val') AS val_top1,
           count(*) FILTER (split_name = 'test') AS n_test,
           avg(CAST(place <= 1 AS INTEGER)) FILTER (split_name = 'test') AS test_top1,
           avg(CAST(place <= 2 AS INTEGER)) FILTER (split_name = 'test') AS test_top2
    FROM scored GROUP BY ALL)
SELECT * FROM epochs WHERE val_top1 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY val_top1 DESC, epoch) = 1"""

ACCURACY_BY_EYE = f"""
WITH {SCORED_OUTPUTS},
eyes AS (
    SELECT filename,
           arg_min(CASE WHEN {IS_LEFT_EYE} THEN 'left' WHEN {IS_RIGHT_EYE} THEN 'right' ELSE 'other' END,
                   row_id) AS side
    FROM scan_catalog GROUP BY filename)
SELECT {_KEY}, coalesce(side, 'unlisted') AS eye, count(*) AS n, count(*) FILTER (y_true = y_pred) AS n_correct,
       n_correct / n AS accuracy
FROM scored LEFT JOIN eyes USING (filename) GROUP BY {_KEY}, eye"""

PATIENT_PREDICTIONS = f"""
WITH owners AS (
    SELECT filename, patient_id FROM scan_catalog QUALIFY row_id = min(row_id) OVER (PARTITION BY filename)),
used AS (
    SELECT *, [exp(x::DOUBLE - list_max(logits)) FOR x IN logits] AS weights
    FROM model_outputs JOIN owners USING (filename)
    WHERE patient_id <> '' AND len(logits) = 20 AND len([x FOR x IN logits IF isfinite(x)]) = 20),
files AS (
    SELECT {_KEY}, patient_id, filename, class_index, avg(weight / list_sum(weights)) AS probability,
           bool_or(y_true = class_index) AS is_true
    FROM (SELECT *, unnest(weights) AS weight, unnest(range(20)) AS class_index FROM used) GROUP BY ALL),
classes AS (
    SELECT {_KEY}, patient_id, CAST(class_index AS INTEGER) AS class_index, count(*) AS n_files,
           if(avg(probability) < 1e-300, 0, avg(probability)) AS probability, count(*) FILTER (is_true) AS votes
    FROM files GROUP BY ALL)
SELECT {_KEY}, patient_id, n_files, list(probability ORDER BY class_index) AS probabilities,
       first(class_index ORDER BY probability DESC, class_index) AS y_pred, max(probability) AS confidence,
       first(class_index ORDER BY votes DESC, class_index) FILTER (votes > 0) AS y_true
FROM classes GROUP BY ALL"""
