from mealmill.cli import main
from mealmill.llm import queries
from mealmill.plans import get_module_plans

if __name__ == "__main__":
    main(plans=get_module_plans(queries), program="mealmill.llm")
